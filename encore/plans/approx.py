"""Approximate and sampled views of listening: sketches, quantiles, heavy hitters, samples.

Each job states its error bound in its docstring; all of them run in one
pass with map-side combining, so their memory per group is fixed however
large the group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.events import distinct_events, is_play, plays, signed_in, utc_date
from encore.operators.sketches import approx_distinct, distinct_sketch, merge_sketches, sketch_estimate
from encore.plans.warehouse import Warehouse
from encore.sources import tables


def approx_listeners_per_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct listeners per artist (HyperLogLog, relative error well under 5 %).

    Repeated rows cannot change a distinct count, so the log is read as is,
    with no de-duplicating shuffle.
    """
    log = tables.listen_log(spark, source_dir)
    return (
        log.where(is_play() & F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(approx_distinct("user_id").alias("listeners_estimate"))
    )


def daily_user_sketches(log: DataFrame) -> DataFrame:
    """Per UTC date and level: a mergeable sketch of the signed-in users."""
    return (
        log.where(signed_in())
        .groupBy(utc_date().alias("activity_date"), "level")
        .agg(distinct_sketch("user_id").alias("users_sketch"))
    )


def approx_daily_unique_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct signed-in users per day and level; the sketches merge across days."""
    sketches = daily_user_sketches(tables.listen_log(spark, source_dir))
    return sketches.select("activity_date", "level", sketch_estimate("users_sketch").alias("users_estimate"))


def rollup_user_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Merge daily sketches over coarser groups (a week, all levels) without rescanning the log."""
    return sketches.groupBy(*by).agg(sketch_estimate(merge_sketches("users_sketch")).alias("users_estimate"))


def rollup_weekly_unique_users(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Estimated distinct signed-in users per week (from Monday), merged from one stored sketch per UTC date."""
    wh = warehouse or Warehouse(spark)
    log = tables.listen_log(spark, source_dir).where(signed_in() & F.col("ts").isNotNull())
    daily = wh.write(log.groupBy(utc_date().alias("activity_date")).agg(distinct_sketch("user_id").alias("users_sketch")), "daily_user_sketches")
    return daily.groupBy(F.trunc("activity_date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("active_days"), sketch_estimate(merge_sketches("users_sketch")).alias("users_estimate")
    )


def session_length_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact session count, approximate median, 90th and 99th percentile of plays per session.

    ``percentile_approx`` with ``accuracy`` 10,000 keeps the rank error
    under 0.01 % of the sessions, inside the 1 % band.
    """
    per_session = (
        plays(tables.listen_log(spark, source_dir)).groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_session.agg(F.count(F.lit(1)).cast("bigint").alias("sessions"), q.alias("_q")).select(
        "sessions",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


TRACKED_SONGS = 65_536  # counters of the sketch: counts are wrong by at most a 20,000th of all plays


def approx_heavy_hitter_songs(spark: SparkSession, source_dir: str, support: float = 0.001) -> DataFrame:
    """(artist, song) pairs with at least ``support`` of all plays, with estimated counts, in one pass over the log.

    A frequent-items sketch of fixed size counts them; tasks send their sketches, however many songs there are.  Estimates
    are never too low, so no song with ``support`` is missed.  ``support`` must be well over the sketch's error.
    """
    p = tables.listen_log(spark, source_dir).where(is_play() & F.col("artist").isNotNull() & F.col("song").isNotNull())
    pair = F.concat(F.length("artist").cast("string"), F.lit(":"), "artist", "song")  # the length tells where the song begins
    top = F.call_function("approx_top_k", pair, F.lit(math.ceil(2 / support)), F.lit(TRACKED_SONGS))
    found = p.agg(F.count(F.lit(1)).alias("plays"), top.alias("top")).select("plays", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("plays") * support)
    size, text = F.substring_index("t.item", ":", 1), F.col("t.item")
    artist = F.substring(text, F.length(size) + 2, size.cast("int"))
    song = F.substring(text, F.length(size) + 2 + size.cast("int"), F.length(text))
    return found.select(artist.alias("artist"), song.alias("song"), F.col("t.count").alias("plays_estimate"))


USERS_LG_K = 16  # 65,536 users are kept of a week; with more, estimates are wrong by about 0.4 %


def returning_listeners(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """For any two weeks, how many users were active in both and in either, estimated from one stored sketch for each week."""
    wh = warehouse or Warehouse(spark)
    log = tables.listen_log(spark, source_dir).where(signed_in())
    sketch = F.theta_sketch_agg("user_id", F.lit(USERS_LG_K)).alias("users")
    weekly = wh.write(log.groupBy(F.trunc(utc_date(), "week").alias("week")).agg(sketch), "weekly_user_sketches")
    first, second = (weekly.select(F.col("week").alias(f"{n}_week"), F.col("users").alias(n)) for n in ("first", "second"))
    return first.join(second, F.col("first_week") < F.col("second_week")).select(
        "first_week", "second_week",
        F.theta_sketch_estimate(F.theta_intersection("first", "second")).cast("double").alias("users_both"),
        F.theta_sketch_estimate(F.theta_union("first", "second", F.lit(USERS_LG_K))).cast("double").alias("users_either"),
    )


SPANS = (1, 7, 28)  # days
SESSIONS_K = 1600  # of a sketch: ranks are wrong by about 0.2 %


def session_length_rolling(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Median, 90th and 99th percentile of plays per session over the last day, week and four weeks, from one stored sketch for each date.

    A session counts on the date of its first play.
    """
    wh = warehouse or Warehouse(spark)
    per_session = plays(tables.listen_log(spark, source_dir)).groupBy("session_id").agg(F.min("ts").alias("ts"), F.count(F.lit(1)).alias("n"))
    summary = per_session.groupBy(utc_date().alias("day")).agg(F.count(F.lit(1)).alias("sessions"), F.kll_sketch_agg_bigint("n", F.lit(SESSIONS_K)).alias("lengths"))
    daily = wh.write(summary, "daily_session_sketches")
    # Each date adds to the spans that end on it or on one of the next dates.
    ends = F.explode(F.flatten(F.array(*[F.transform(F.sequence(F.lit(0), F.lit(s - 1)), lambda d: F.struct(F.date_add("day", d).alias("last_date"), F.lit(s).alias("span_days"))) for s in SPANS])))
    spans = daily.select(ends.alias("e"), "sessions", "lengths").select("e.*", "sessions", "lengths").join(daily.select(F.col("day").alias("last_date")), "last_date")
    merged = spans.groupBy("last_date", "span_days").agg(F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("lengths", F.lit(SESSIONS_K)).alias("lengths"))
    at = lambda q: F.kll_sketch_get_quantile_bigint("lengths", F.lit(q))
    return merged.select("last_date", "span_days", "sessions", at(0.5).alias("p50"), at(0.9).alias("p90"), at(0.99).alias("p99"))


def sample_plays(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of distinct plays: each kept independently with probability ``fraction``.

    The keep decision hashes the play's own values with the seed, so the
    same input and seed give the same rows on any partitioning and after
    a lost task is recomputed.
    """
    cols = ["ts", "user_id", "session_id", "item_in_session", "level", "artist", "song", "length"]
    p = distinct_events(tables.listen_log(spark, source_dir), is_play())
    event_cols = [c for c in p.columns]
    u = (F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in event_cols]), F.lit(1 << 53)) / float(1 << 53))
    return p.where(u < fraction).select(*cols)
