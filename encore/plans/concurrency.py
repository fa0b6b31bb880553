"""How many songs play at the same moment, and who plays in two sessions at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.calendar import MILLIS_PER_DAY
from encore.operators.events import plays, utc_date, utc_time
from encore.operators.ordered import hour_bucket, running_total
from encore.plans.reference_sql import utc_date as date_sql, utc_ts, with_events
from encore.sources import tables


def peak_concurrent(played: DataFrame) -> DataFrame:
    """Per UTC date on which a play starts: the most plays that run at one moment, and the first such moment.

    ``played`` has ``ts`` in milliseconds and ``length`` in seconds, of which only whole ones count.  Each play adds one at
    its start and takes one away at its end; the running total of these changes is the number of plays.  A change of
    nothing at midnight lets plays of the day before count from the first moment of a date.
    """
    change = lambda at, by, starts: F.struct(at.alias("ts"), F.lit(by).alias("by"), F.lit(starts).alias("starts"))
    start, seconds = F.col("ts"), F.col("length").cast("bigint")
    changes = F.array(change(start, 1, 1), change(start + seconds * 1000, -1, 0), change(start - F.pmod(start, F.lit(MILLIS_PER_DAY)), 0, 0))
    moments = played.where(seconds >= 1).select(F.explode(changes).alias("c")).groupBy("c.ts").agg(F.sum("c.by").alias("by"), F.sum("c.starts").alias("starts"))
    running = running_total(moments, "ts", hour_bucket("ts"), "by", "running")
    best = F.min(F.struct((-F.col("running")).alias("less"), "ts"))
    daily = running.groupBy(utc_date().alias("activity_date")).agg(best.alias("best"), F.sum("starts").alias("starts")).where("starts > 0")
    return daily.select("activity_date", (-F.col("best.less")).alias("peak_plays"), utc_time("best.ts").alias("peak_at"))


def peak_concurrent_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date, how many songs play at once at most, and when, to plan streaming capacity."""
    return peak_concurrent(plays(tables.listen_log(spark, source_dir)))


PEAK_CONCURRENT_PLAYS_SQL = with_events(f"""
, p AS (SELECT ts, ts + 1000 * CAST(trunc(length) AS BIGINT) AS te FROM pl WHERE trunc(length) >= 1),
d AS (SELECT ts, 1 AS step FROM p UNION ALL SELECT te, -1 FROM p UNION ALL SELECT DISTINCT ts - ts % 86400000, 0 FROM p),
m AS (SELECT ts, sum(sum(step)) OVER (ORDER BY ts) AS running FROM d GROUP BY ts),
r AS (SELECT *, row_number() OVER (PARTITION BY {date_sql()} ORDER BY running DESC, ts) AS rn FROM m)
SELECT {date_sql()} AS activity_date, CAST(running AS BIGINT) AS peak_plays, {utc_ts()} AS peak_at
FROM r WHERE rn = 1 AND {date_sql()} IN (SELECT {date_sql()} FROM p)
""")


def shared_listening(played: DataFrame) -> DataFrame:
    """Per user with two or more sessions that play at the same moment: for how long, how many sessions, and since when.

    The plays of a session are first joined to spells, in which at least one of them runs.  Where a spell begins or ends, the
    number of the user's playing sessions changes, and with it whether the moment is shared.  ``shared`` is the shared time
    up to such a change, so what it grows by during a session's spells is the time that the session shares.
    """
    seconds = F.col("length").cast("bigint")
    change = lambda at, by: F.struct(at.alias("ts"), F.lit(by).alias("by"))
    changes = F.explode(F.array(change(F.col("ts"), 1), change(F.col("ts") + seconds * 1000, -1))).alias("c")
    moments = played.where(seconds >= 1).select("user_id", "session_id", changes).groupBy("user_id", "session_id", "c.ts").agg(F.sum("c.by").alias("by"))

    at_least = lambda n, running: (running >= n).cast("bigint")
    turn = lambda n: at_least(n, F.col("running")) - at_least(n, F.col("running") - F.col("by"))
    spells = running_total(moments, "ts", hour_bucket("ts"), "by", "running", ["user_id", "session_id"])
    spells = spells.select("user_id", "session_id", "ts", turn(1).alias("turn")).where("turn != 0")

    sessions = spells.groupBy("user_id", "ts").agg(F.sum("turn").alias("by"))
    sessions = running_total(sessions, "ts", hour_bucket("ts"), "by", "running", ["user_id"]).withColumn("begins", turn(2)).withColumn("begun", F.col("begins") * F.col("ts"))
    sessions = running_total(sessions, "ts", hour_bucket("ts"), "begun", "begun_so_far", ["user_id"])
    shared = at_least(2, F.col("running")) * F.col("ts") - F.col("begun_so_far")
    first = F.when(F.col("begins") == 1, F.col("ts"))

    each = spells.join(sessions.select("user_id", "ts", shared.alias("shared"), first.alias("first")), ["user_id", "ts"])
    each = each.groupBy("user_id", "session_id").agg(F.sum(-F.col("turn") * F.col("shared")).alias("own"), F.max("shared").alias("shared"), F.min("first").alias("first"))
    users = each.groupBy("user_id").agg(F.max("shared").alias("shared_ms"), F.count_if(F.col("own") > 0).alias("sessions"), F.min("first").alias("first"))
    return users.where("shared_ms > 0").select("user_id", "shared_ms", "sessions", utc_time("first").alias("first_at"))


def shared_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that play music in two sessions at the same time, a sign of a shared login."""
    return shared_listening(plays(tables.listen_log(spark, source_dir)))


SHARED_ACCOUNTS_SQL = with_events(f"""
, p AS (SELECT DISTINCT user_id, session_id, ts, ts + 1000 * CAST(trunc(length) AS BIGINT) AS te FROM pl WHERE trunc(length) >= 1),
c AS (SELECT user_id, ts AS t FROM p UNION SELECT user_id, te FROM p),
g AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS u FROM c),
s AS (SELECT g.user_id, t, u, list(DISTINCT session_id) AS playing FROM g JOIN p ON p.user_id = g.user_id AND p.ts <= t AND p.te > t
      GROUP BY ALL HAVING count(DISTINCT session_id) >= 2)
SELECT user_id, CAST(sum(u - t) AS BIGINT) AS shared_ms, CAST(len(list_distinct(flatten(list(playing)))) AS BIGINT) AS sessions,
       {utc_ts('min(t)')} AS first_at
FROM s GROUP BY user_id
""")
