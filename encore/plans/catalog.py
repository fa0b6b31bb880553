"""Reports that match the activity log against the song catalogue, and catalogue upkeep.

A play matches a catalogue song when title equals song and artist name
equals artist, exactly.  The catalogue side is reduced to its distinct match
keys before any join, so a join never multiplies plays; the planner
broadcasts it while its estimated size is under the broadcast threshold and
falls back to a sort-merge join (with adaptive skew splitting) beyond.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import loose_text_key
from encore.operators.events import plays, utc_date
from encore.operators.ranking import top_n
from encore.plans.reference_sql import utc_date as _d
from encore.plans.reference_sql import with_events
from encore.plans.warehouse import Warehouse
from encore.sources import tables


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("bigint")


def exact_keys(catalog: DataFrame) -> DataFrame:
    """Distinct (title, artist_name) pairs of the catalogue, as ``(_song, _artist)``."""
    return (
        catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select(F.col("title").alias("_song"), F.col("artist_name").alias("_artist"))
        .distinct()
    )


def loose_keys(catalog: DataFrame) -> DataFrame:
    """Distinct case- and space-insensitive (title, artist_name) keys."""
    return (
        catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select(loose_text_key("title").alias("_lsong"), loose_text_key("artist_name").alias("_lartist"))
        .distinct()
    )


def flag_exact_match(p: DataFrame, catalog: DataFrame, flag: str = "matched") -> DataFrame:
    keys = exact_keys(catalog).withColumn(flag, F.lit(True))
    out = p.join(keys, (p["song"] == keys["_song"]) & (p["artist"] == keys["_artist"]), "left")
    return out.drop("_song", "_artist").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _daily_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays ``_n`` per song, artist and UTC date: counted before any join, so a hit song has one row a day."""
    p = plays(tables.listen_log(spark, source_dir))
    return p.groupBy("song", "artist", utc_date().alias("play_date")).agg(_count().alias("_n"))


def _plays_where(condition: F.Column) -> F.Column:
    return F.sum(F.when(condition, F.col("_n")).otherwise(0)).cast("bigint")


def match_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC date: plays, plays that find a catalogue song exactly, and plays that do not."""
    flagged = flag_exact_match(_daily_plays(spark, source_dir), tables.song_catalog(spark, source_dir))
    return (
        flagged.groupBy("play_date")
        .agg(F.sum("_n").alias("plays"), _plays_where(F.col("matched")).alias("matched_plays"))
        .withColumn("unmatched_plays", (F.col("plays") - F.col("matched_plays")).cast("bigint"))
    )


def match_plays_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC date: plays matched exactly, and matched ignoring case and surrounding spaces."""
    catalog = tables.song_catalog(spark, source_dir)
    flagged = flag_exact_match(_daily_plays(spark, source_dir), catalog, "exact")
    loose = loose_keys(catalog).withColumn("loose", F.lit(True))
    flagged = flagged.join(
        loose,
        (loose_text_key("song") == loose["_lsong"]) & (loose_text_key("artist") == loose["_lartist"]),
        "left",
    )
    return flagged.groupBy("play_date").agg(
        F.sum("_n").alias("plays"),
        _plays_where(F.col("exact")).alias("exact_matched"),
        _plays_where(F.col("exact") | F.coalesce(F.col("loose"), F.lit(False))).alias("loose_matched"),
    )


def unmatched_songs_top(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most played (artist, song) pairs that the catalogue cannot match."""
    catalog = tables.song_catalog(spark, source_dir)
    p = plays(tables.listen_log(spark, source_dir), require_song=True).groupBy("artist", "song").agg(_count().alias("plays"))
    keys = exact_keys(catalog)
    unmatched = p.join(keys, (p["song"] == keys["_song"]) & (p["artist"] == keys["_artist"]), "left_anti")
    ranked = top_n(unmatched, n, [F.col("plays").desc(), F.col("artist").asc(), F.col("song").asc()])
    titles = catalog.where(F.col("title").isNotNull()).select(F.col("title").alias("_title")).distinct()
    known = ranked.join(titles, ranked["song"] == titles["_title"], "left")
    return known.select(
        "rank", "artist", "song", "plays", F.col("_title").isNotNull().alias("title_known")
    )


def song_length_mismatch(spark: SparkSession, source_dir: str, tolerance: float = 1.0) -> DataFrame:
    """Matched plays whose logged length differs from the catalogue duration by more than a second."""
    catalog = (
        tables.song_catalog(spark, source_dir)
        .where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull())
        .select(F.col("title").alias("_song"), F.col("artist_name").alias("_artist"), "song_id", "duration")
        .distinct()
    )
    p = (
        plays(tables.listen_log(spark, source_dir))
        .where(F.col("length").isNotNull())
        .groupBy("artist", "song", "length")
        .agg(_count().alias("_n"))
    )
    joined = p.join(catalog, (p["song"] == catalog["_song"]) & (p["artist"] == catalog["_artist"]))
    diff = F.abs(F.col("length") - F.col("duration"))
    return (
        joined.where(diff > tolerance)
        .groupBy("artist", "song", "song_id", "duration")
        .agg(F.sum("_n").alias("plays"), F.max(diff).cast("double").alias("max_diff"))
    )


def catalog_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners for every catalogue (song_id, title, artist_name), unplayed included."""
    p = plays(tables.listen_log(spark, source_dir), require_song=True)
    per_pair = p.groupBy("song", "artist").agg(
        _count().alias("_plays"), F.countDistinct("user_id").cast("bigint").alias("_listeners")
    )
    songs = tables.song_catalog(spark, source_dir).select("song_id", "title", "artist_name").distinct()
    joined = songs.join(
        per_pair, (songs["title"] == per_pair["song"]) & (songs["artist_name"] == per_pair["artist"]), "left"
    )
    return joined.select(
        "song_id",
        "title",
        "artist_name",
        F.coalesce("_plays", F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce("_listeners", F.lit(0)).cast("bigint").alias("listeners"),
    )


def catalog_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song and artist ids whose catalogue files disagree, with versions and files per id.

    Versions are distinct tuples (nulls equal), counted by de-duplicating
    the tuples first; ``countDistinct`` would skip tuples holding a null.
    """
    catalog = tables.song_catalog(spark, source_dir)

    def conflicts(kind: str, id_col: str, version_cols: list[str]) -> DataFrame:
        files = catalog.groupBy(id_col).agg(_count().alias("files"))
        versions = catalog.select(id_col, *version_cols).distinct().groupBy(id_col).agg(_count().alias("versions"))
        return (
            versions.where(F.col("versions") > 1)
            .join(files, id_col)
            .select(F.lit(kind).alias("kind"), F.col(id_col).alias("id"), "versions", "files")
        )

    return conflicts("song", "song_id", ["title", "artist_id", "artist_name", "duration", "year"]).unionByName(
        conflicts("artist", "artist_id", ["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    )


CURRENT_SONG_COLUMNS = ["song_id", "file_path", "title", "artist_id", "artist_name", "duration", "year", "file_time"]


def latest_per_song(rows: DataFrame) -> DataFrame:
    """The row with the greatest (file_time, file_path) per song_id, as one aggregate.

    ``max`` over a struct led by the ordering keys is associative and
    commutative, so merging batches in any order gives the same rows.
    """
    ordered = F.struct("file_time", "file_path", *[c for c in CURRENT_SONG_COLUMNS if c not in ("file_time", "file_path", "song_id")])
    best = rows.groupBy("song_id").agg(F.max(ordered).alias("_b"))
    return best.select("song_id", *[F.col(f"_b.{c}").alias(c) for c in CURRENT_SONG_COLUMNS if c != "song_id"]).select(
        *CURRENT_SONG_COLUMNS
    )


def merge_current_songs(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert catalogue files into the current-songs table by song_id."""
    rows = updates.select(*CURRENT_SONG_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_SONG_COLUMNS).unionByName(rows)
    return latest_per_song(rows)


def upsert_song_catalog_latest(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the catalogue into its source's table of current songs: latest file per song id wins."""
    wh = warehouse or Warehouse(spark)
    name = f"current_songs_{crc32(source_dir.encode()):08x}"
    current = wh.read(name) if wh.exists(name) else None
    merged = merge_current_songs(current, tables.song_catalog(spark, source_dir))
    return wh.write(merged, name, sort_by=["song_id"])


# -- reference SQL (DuckDB) stating what each job returns ------------------------

MATCH_RATE_DAILY_SQL = with_events(rf"""
, m AS (SELECT {_d()} AS play_date,
               EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = pl.song AND c.artist_name = pl.artist) AS matched
        FROM pl)
SELECT play_date, count(*) AS plays, count(*) FILTER (WHERE matched) AS matched_plays,
       count(*) FILTER (WHERE NOT matched) AS unmatched_plays
FROM m GROUP BY 1
""")

MATCH_PLAYS_NORMALIZED_SQL = with_events(rf"""
, k AS (SELECT DISTINCT lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS t,
                        lower(regexp_replace(artist_name, '^\s+|\s+$', '', 'g')) AS a
        FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL),
m AS (SELECT {_d()} AS play_date,
             EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = pl.song AND c.artist_name = pl.artist) AS exact,
             EXISTS (SELECT 1 FROM k WHERE k.t = lower(regexp_replace(pl.song, '^\s+|\s+$', '', 'g'))
                                       AND k.a = lower(regexp_replace(pl.artist, '^\s+|\s+$', '', 'g'))) AS loose
      FROM pl)
SELECT play_date, count(*) AS plays, count(*) FILTER (WHERE exact) AS exact_matched,
       count(*) FILTER (WHERE exact OR loose) AS loose_matched
FROM m GROUP BY 1
""")

UNMATCHED_SONGS_TOP_SQL = with_events(rf"""
, u AS (SELECT artist, song, count(*) AS plays FROM pls
        WHERE NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = pls.song AND c.artist_name = pls.artist)
        GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY plays DESC, artist, song) AS INTEGER) AS rank FROM u)
SELECT rank, artist, song, plays,
       EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = r.song) AS title_known
FROM r WHERE rank <= 20
""")

SONG_LENGTH_MISMATCH_SQL = with_events(rf"""
, c AS (SELECT DISTINCT title, artist_name, song_id, duration FROM song_catalog
        WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL)
SELECT p.artist, p.song, c.song_id, c.duration, count(*) AS plays, max(abs(p.length - c.duration)) AS max_diff
FROM pl p JOIN c ON c.title = p.song AND c.artist_name = p.artist
WHERE p.length IS NOT NULL AND abs(p.length - c.duration) > 1
GROUP BY 1, 2, 3, 4
""")

CATALOG_COVERAGE_SQL = with_events(rf"""
, s AS (SELECT DISTINCT song_id, title, artist_name FROM song_catalog)
SELECT s.song_id, s.title, s.artist_name, count(p.user_id) AS plays, count(DISTINCT p.user_id) AS listeners
FROM s LEFT JOIN pls p ON p.song = s.title AND p.artist = s.artist_name
GROUP BY 1, 2, 3
""")

CATALOG_CONFLICTS_SQL = r"""
WITH sv AS (SELECT song_id AS id, count(*) AS versions FROM
              (SELECT DISTINCT song_id, title, artist_id, artist_name, duration, year FROM song_catalog) GROUP BY 1),
sf AS (SELECT song_id AS id, count(*) AS files FROM song_catalog GROUP BY 1),
av AS (SELECT artist_id AS id, count(*) AS versions FROM
         (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
       GROUP BY 1),
af AS (SELECT artist_id AS id, count(*) AS files FROM song_catalog GROUP BY 1)
SELECT 'song' AS kind, id, versions, files FROM sv JOIN sf USING (id) WHERE versions > 1
UNION ALL
SELECT 'artist' AS kind, id, versions, files FROM av JOIN af USING (id) WHERE versions > 1
"""

UPSERT_SONG_CATALOG_LATEST_SQL = r"""
SELECT song_id, file_path, title, artist_id, artist_name, duration, year, file_time FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_time DESC, file_path DESC) AS rn FROM song_catalog)
WHERE rn = 1
"""
