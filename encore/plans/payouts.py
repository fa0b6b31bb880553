"""What the artists are paid, and the catalogue facts that a play was made under."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.events import plays, utc_date, utc_time
from encore.plans.reference_sql import utc_date as date_sql, utc_ts, with_events
from encore.sources import tables


def payout_shares(played: DataFrame, songs: DataFrame) -> DataFrame:
    """Per month and artist: the share of the month's payout, with the plays and users that bring it.

    Each user brings an equal part of the month, split over their plays and then over the artists of each play.
    Plays are counted by user, month and song before anything is joined, so a song on everybody's list is one row a user.
    """
    month = F.trunc(utc_date(), "month").alias("month")
    counted = played.groupBy("user_id", month, "artist", "song").agg(F.count(F.lit(1)).alias("n"))
    owners = songs.groupBy(F.col("artist_name").alias("artist"), F.col("title").alias("song")).agg(F.collect_set("artist_id").alias("owners"))
    paying = counted.join(owners, ["artist", "song"])
    months = paying.groupBy("user_id", "month").agg(F.sum("n").alias("of"))
    payers = months.groupBy("month").agg(F.count(F.lit(1)).alias("users"))
    split = paying.join(months, ["user_id", "month"]).select("month", "user_id", "n", (F.col("n") / F.col("of") / F.size("owners")).alias("part"), F.explode("owners").alias("artist_id"))
    by_user = split.groupBy("month", "artist_id", "user_id").agg(F.sum("part").alias("part"), F.sum("n").alias("n"))
    artists = by_user.groupBy("month", "artist_id").agg(F.sum("part").alias("part"), F.sum("n").alias("plays"), F.count(F.lit(1)).alias("payers"))
    return artists.join(payers, "month").select("month", "artist_id", (F.col("part") / F.col("users")).alias("payout_share"), "plays", "payers")


def artist_payout_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly statement for paying artists: every paying user's month, split over the artists they played."""
    return payout_shares(plays(tables.listen_log(spark, source_dir).where("level = 'paid'")), tables.song_catalog(spark, source_dir))


def song_versions(songs: DataFrame) -> DataFrame:
    """The catalogue as history: each published version of a song with ``valid_from`` and ``valid_to``, null for the last one.

    Of versions published at the same time, the one with the greatest ``file_path`` counts.
    """
    facts = F.struct("file_path", "title", "artist_name", "artist_id", "duration", "year")
    versions = songs.groupBy("song_id", F.col("file_time").alias("valid_from")).agg(F.max(facts).alias("v"))
    following = F.lead("valid_from").over(Window.partitionBy("song_id").orderBy("valid_from"))
    return versions.select("song_id", "valid_from", following.alias("valid_to"), "v.*")


def plays_with_song_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every play with the catalogue facts in force when it was played, so that later corrections don't rewrite past reports."""
    played = plays(tables.listen_log(spark, source_dir)).select(utc_time().alias("played_at"), "user_id", "session_id", "item_in_session", "artist", "song")
    in_force = (F.col("valid_from") <= F.col("played_at")) & (F.col("valid_to").isNull() | (F.col("played_at") < F.col("valid_to")))
    same = (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name"))
    found = played.join(song_versions(tables.song_catalog(spark, source_dir)), same & in_force, "left")
    return found.select(*played.columns, "song_id", "artist_id", "duration", "year", "file_path")


ARTIST_PAYOUT_SHARES_SQL = with_events(f"""
, c AS (SELECT DISTINCT title, artist_name, artist_id FROM song_catalog),
p AS (SELECT row_number() OVER () AS play, user_id, CAST(date_trunc('month', {date_sql()}) AS DATE) AS month, artist, song FROM pl WHERE level = 'paid'),
a AS (SELECT play, user_id, month, artist_id, count(*) OVER (PARTITION BY play) AS artists FROM p JOIN c ON song = title AND artist = artist_name),
u AS (SELECT user_id, month, count(DISTINCT play) AS plays, count(*) OVER (PARTITION BY month) AS users FROM a GROUP BY user_id, month)
SELECT month, artist_id, sum(1.0::DOUBLE / users / u.plays / artists) AS payout_share, count(*) AS plays, count(DISTINCT user_id) AS payers
FROM a JOIN u USING (user_id, month) GROUP BY month, artist_id
""")

PLAYS_WITH_SONG_VERSION_SQL = with_events(f"""
, v AS (SELECT *, lead(file_time) OVER (PARTITION BY song_id ORDER BY file_time) AS until FROM (
        SELECT * FROM song_catalog QUALIFY row_number() OVER (PARTITION BY song_id, file_time ORDER BY file_path DESC) = 1))
SELECT {utc_ts('ts')} AS played_at, user_id, session_id, item_in_session, artist, song, song_id, artist_id, duration, year, file_path
FROM pl LEFT JOIN v ON song = title AND artist = artist_name AND file_time <= {utc_ts('ts')} AND (until IS NULL OR {utc_ts('ts')} < until)
""")
