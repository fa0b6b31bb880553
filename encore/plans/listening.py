"""Listening reports over the activity log.

Every report counts an event once however often its line was delivered
(see ``encore.operators.events``), aggregates with partial (map-side)
aggregation so a heavy user or a hit song never gathers in one task, and
compares text exactly (Spark compares strings by code point).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.calendar import MILLIS_PER_DAY, hour_of, week_monday, weekday_sunday0
from encore.functions.cleaning import epoch_millis_to_utc as utc_time_of
from encore.functions.text import platform_of, state_of
from encore.operators.events import PLAY_PAGE, distinct_events, plays, signed_in, signed_in_events, utc_date, utc_time
from encore.operators.ranking import argmax_per_group, median_per_group, top_n, top_n_per_group
from encore.plans.reference_sql import utc_date as _d
from encore.plans.reference_sql import utc_ts as _t
from encore.plans.reference_sql import week_monday as _wk
from encore.plans.reference_sql import with_events
from encore.sources import tables


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.listen_log(spark, source_dir)


def _listeners() -> F.Column:
    return F.countDistinct("user_id").cast("bigint")


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("bigint")


def top_songs(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most played (artist, song) pairs as logged, with their listeners."""
    per_song = (
        plays(_log(spark, source_dir), require_song=True)
        .groupBy("artist", "song")
        .agg(_count().alias("plays"), _listeners().alias("listeners"))
    )
    ranked = top_n(per_song, n, [F.col("plays").desc(), F.col("artist").asc(), F.col("song").asc()])
    return ranked.select("rank", "artist", "song", "plays", "listeners")


def top_artists(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most played artists as logged, with listeners and distinct songs."""
    per_artist = (
        plays(_log(spark, source_dir))
        .where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(
            _count().alias("plays"),
            _listeners().alias("listeners"),
            F.countDistinct("song").cast("bigint").alias("songs"),
        )
    )
    ranked = top_n(per_artist, n, [F.col("plays").desc(), F.col("artist").asc()])
    return ranked.select("rank", "artist", "plays", "listeners", "songs")


def plays_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners per UTC hour of day; all 24 hours, empty ones as 0."""
    per_hour = (
        plays(_log(spark, source_dir))
        .select(hour_of(utc_time()).alias("hour"), "user_id")
        .groupBy("hour")
        .agg(_count().alias("plays"), _listeners().alias("listeners"))
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return (
        hours.join(F.broadcast(per_hour), "hour", "left")
        .select(
            "hour",
            F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
            F.coalesce("listeners", F.lit(0)).cast("bigint").alias("listeners"),
        )
    )


def plays_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners per weekday (Sunday 0) and level."""
    return (
        plays(_log(spark, source_dir))
        .select(weekday_sunday0(utc_time()).alias("weekday"), "level", "user_id")
        .groupBy("weekday", "level")
        .agg(_count().alias("plays"), _listeners().alias("listeners"))
    )


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC date: active users, paying users and plays of signed-in users."""
    return (
        signed_in_events(_log(spark, source_dir))
        .select(utc_date().alias("activity_date"), "user_id", "level", "page")
        .groupBy("activity_date")
        .agg(
            _listeners().alias("active_users"),
            F.countDistinct(F.when(F.col("level") == "paid", F.col("user_id"))).cast("bigint").alias("paid_users"),
            F.count_if(F.col("page") == PLAY_PAGE).cast("bigint").alias("plays"),
        )
    )


def weekly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per Monday-to-Sunday week: active users, plays and users first seen that week."""
    events = signed_in_events(_log(spark, source_dir)).select(
        week_monday(utc_date()).alias("week_start"), "user_id", "page", "ts"
    )
    weekly = events.groupBy("week_start").agg(
        _listeners().alias("active_users"),
        F.count_if(F.col("page") == PLAY_PAGE).cast("bigint").alias("plays"),
    )
    first_week = (
        events.groupBy("user_id")
        .agg(F.min("ts").alias("ts"))
        .select(week_monday(utc_date()).alias("week_start"))
        .groupBy("week_start")
        .agg(_count().alias("new_users"))
    )
    return weekly.join(first_week, "week_start", "left").select(
        "week_start", "active_users", "plays", F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users")
    )


def plays_by_level_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC date and level: plays, listeners and seconds played."""
    return (
        plays(_log(spark, source_dir))
        .select(utc_date().alias("play_date"), "level", "user_id", "length")
        .groupBy("play_date", "level")
        .agg(
            _count().alias("plays"),
            _listeners().alias("listeners"),
            F.coalesce(F.sum("length"), F.lit(0.0)).cast("double").alias("seconds"),
        )
    )


def top_artist_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every location, the artist played most there (ties to the smallest name)."""
    located = plays(_log(spark, source_dir)).where(F.col("location").isNotNull() & F.col("artist").isNotNull())
    per_pair = located.groupBy("location", "artist").agg(_count().alias("artist_plays"))
    best = argmax_per_group(per_pair, ["location"], "artist_plays", ["artist"])
    totals = per_pair.groupBy("location").agg(F.sum("artist_plays").cast("bigint").alias("location_plays"))
    return best.join(totals, "location").select(
        "location", "artist", F.col("artist_plays").cast("bigint"), "location_plays"
    )


def plays_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners per client platform read from the user agent."""
    return (
        plays(_log(spark, source_dir))
        .select(platform_of("user_agent").alias("platform"), "user_id")
        .groupBy("platform")
        .agg(_count().alias("plays"), _listeners().alias("listeners"))
    )


def user_listening_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile per listener: plays, breadth, seconds, first and last play, active days."""
    p = plays(_log(spark, source_dir))
    return p.groupBy("user_id").agg(
        _count().alias("plays"),
        F.countDistinct(F.when(F.col("artist").isNotNull() & F.col("song").isNotNull(), F.struct("artist", "song")))
        .cast("bigint")
        .alias("distinct_songs"),
        F.countDistinct("artist").cast("bigint").alias("distinct_artists"),
        F.sum("length").cast("double").alias("seconds"),
        utc_time_of(F.min("ts")).alias("first_play"),
        utc_time_of(F.max("ts")).alias("last_play"),
        F.countDistinct(utc_date()).cast("bigint").alias("active_days"),
    )


def user_top_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listener's most played artist and its share of their plays."""
    per_pair = (
        plays(_log(spark, source_dir))
        .where(F.col("artist").isNotNull())
        .groupBy("user_id", "artist")
        .agg(_count().alias("artist_plays"))
    )
    best = argmax_per_group(per_pair, ["user_id"], "artist_plays", ["artist"])
    totals = per_pair.groupBy("user_id").agg(F.sum("artist_plays").alias("_total"))
    return best.join(totals, "user_id").select(
        "user_id",
        "artist",
        F.col("artist_plays").cast("bigint"),
        (F.col("artist_plays") / F.col("_total")).cast("double").alias("share"),
    )


def error_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC date: events, not-found errors, their share, and errors of signed-in users."""
    events = distinct_events(_log(spark, source_dir))
    return (
        events.select(
            utc_date().alias("activity_date"),
            (F.col("status") == 404).alias("_err"),
            signed_in().alias("_user"),
        )
        .groupBy("activity_date")
        .agg(
            _count().alias("events"),
            F.count_if("_err").cast("bigint").alias("errors"),
            F.count_if(F.col("_err") & F.col("_user")).cast("bigint").alias("user_errors"),
        )
        .select(
            "activity_date",
            "events",
            "errors",
            (F.col("errors") / F.col("events")).cast("double").alias("error_share"),
            "user_errors",
        )
    )


def ad_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per free-plan user and day: adverts shown, songs played and adverts per play."""
    cond = (F.col("level") == "free") & signed_in() & F.col("page").isin("Ad Shown", PLAY_PAGE)
    return (
        distinct_events(_log(spark, source_dir), cond)
        .select("user_id", utc_date().alias("activity_date"), "page")
        .groupBy("user_id", "activity_date")
        .agg(
            F.count_if(F.col("page") == "Ad Shown").cast("bigint").alias("ads"),
            F.count_if(F.col("page") == PLAY_PAGE).cast("bigint").alias("plays"),
        )
        .withColumn("ads_per_play", F.when(F.col("plays") > 0, F.col("ads") / F.col("plays")).cast("double"))
    )


def plays_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays, listeners and locations by the state part of the location."""
    return (
        plays(_log(spark, source_dir))
        .select(state_of("location").alias("state"), "user_id", "location")
        .where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            _count().alias("plays"),
            _listeners().alias("listeners"),
            F.countDistinct("location").cast("bigint").alias("locations"),
        )
    )


def listening_by_gender_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays, listeners and seconds by gender and plan, nulls as their own group."""
    return (
        plays(_log(spark, source_dir))
        .groupBy("gender", "level")
        .agg(
            _count().alias("plays"),
            _listeners().alias("listeners"),
            F.coalesce(F.sum("length"), F.lit(0.0)).cast("double").alias("seconds"),
        )
        .withColumn("seconds_per_listener", (F.col("seconds") / F.col("listeners")).cast("double"))
    )


def user_song_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The implicit user-by-song play matrix: plays, active days, last played."""
    return (
        plays(_log(spark, source_dir), require_song=True)
        .groupBy("user_id", "artist", "song")
        .agg(
            _count().alias("plays"),
            F.countDistinct(utc_date()).cast("bigint").alias("active_days"),
            utc_time_of(F.max("ts")).alias("last_played"),
        )
    )


def new_users_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """New signed-in users per first day, and the median days from registration."""
    per_user = (
        _log(spark, source_dir)
        .where(signed_in())
        .groupBy("user_id")
        .agg(F.min("ts").alias("ts"), F.min("registration").alias("_reg"))
    )
    since = ((F.col("ts") - F.col("_reg")) / F.lit(float(MILLIS_PER_DAY))).alias("_days")
    first_seen = per_user.select(utc_date().alias("first_date"), since)
    median = median_per_group(first_seen, "first_date", "_days", F.floor(F.col("_days") * 1440), "median_days_since_registration")
    return first_seen.groupBy("first_date").agg(_count().alias("new_users")).join(median, "first_date", "left")


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per app session: user, start, end, events, plays, seconds, last item."""
    events = distinct_events(_log(spark, source_dir))
    is_play_ = F.col("page") == PLAY_PAGE
    return events.groupBy("session_id").agg(
        F.min(F.when(signed_in(), F.col("user_id"))).alias("user_id"),
        utc_time_of(F.min("ts")).alias("started_at"),
        utc_time_of(F.max("ts")).alias("ended_at"),
        _count().alias("events"),
        F.count_if(is_play_).cast("bigint").alias("plays"),
        F.coalesce(F.sum(F.when(is_play_, F.col("length"))), F.lit(0.0)).cast("double").alias("seconds"),
        F.max("item_in_session").alias("max_item"),
    )


def upgrade_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: users who opened the upgrade page, and those who then upgraded that day."""
    per_user_day = (
        distinct_events(_log(spark, source_dir), signed_in() & F.col("page").isin("Upgrade", "Submit Upgrade"))
        .select("user_id", utc_date().alias("activity_date"), "page", "ts")
        .groupBy("activity_date", "user_id")
        .agg(
            F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("_first_view"),
            F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("_last_submit"),
        )
        .where(F.col("_first_view").isNotNull())
    )
    return (
        per_user_day.groupBy("activity_date")
        .agg(
            _count().alias("viewers"),
            F.count_if(F.col("_last_submit") >= F.col("_first_view")).cast("bigint").alias("converters"),
        )
        .withColumn("conversion", (F.col("converters") / F.col("viewers")).cast("double"))
    )


def churned_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who cancelled: when, on which plan, and their listening before."""
    events = signed_in_events(_log(spark, source_dir)).select("user_id", "ts", "page", "level")
    cancels = events.where(F.col("page") == "Cancel Done")
    first = cancels.groupBy("user_id").agg(F.min(F.struct("ts", "level")).alias("_c")).select(
        "user_id", F.col("_c.ts").alias("_cancel_ts"), F.col("_c.level").alias("level")
    )
    joined = events.drop("level").join(first, "user_id")
    before = F.col("ts") < F.col("_cancel_ts")
    return joined.groupBy("user_id", "_cancel_ts", "level").agg(
        F.count_if(before & (F.col("page") == PLAY_PAGE)).cast("bigint").alias("plays_before"),
        F.countDistinct(F.when(before, utc_date())).cast("bigint").alias("active_days_before"),
        F.count_if(F.col("ts") > F.col("_cancel_ts")).cast("bigint").alias("events_after"),
    ).select(
        "user_id",
        utc_time_of(F.col("_cancel_ts")).alias("cancelled_at"),
        "level",
        "plays_before",
        "active_days_before",
        "events_after",
    )


def retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention: of the users first seen in a week, how many are active each later week."""
    user_weeks = (
        _log(spark, source_dir)
        .where(signed_in())
        .select("user_id", week_monday(utc_date()).alias("week"))
        .distinct()
    )
    cohorts = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(_count().alias("cohort_size"))
    active = (
        user_weeks.join(cohorts, "user_id")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "user_id")
        .groupBy("cohort_week", "week_offset")
        .agg(_count().alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active_users")


def song_popularity_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily plays per song with a trailing seven-day total.

    The window runs over one song's days only (at most one row per day), so a
    hit song never makes a large window partition.
    """
    daily = (
        plays(_log(spark, source_dir), require_song=True)
        .select("artist", "song", utc_date().alias("play_date"))
        .groupBy("artist", "song", "play_date")
        .agg(_count().alias("plays"))
    )
    w = Window.partitionBy("artist", "song").orderBy(F.unix_date("play_date")).rangeBetween(-6, 0)
    return daily.withColumn("plays_7d", F.sum("plays").over(w).cast("bigint"))


def trending_songs(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Per week, the ``n`` songs whose plays grew most over the week before."""
    weekly = (
        plays(_log(spark, source_dir), require_song=True, columns=["artist", "song", "ts"])
        .select("artist", "song", week_monday(utc_date()).alias("week_start"))
        .groupBy("week_start", "artist", "song")
        .agg(_count().alias("plays"))
    )
    prev = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), "artist", "song", F.col("plays").alias("plays_prev")
    )
    grown = weekly.join(prev, ["week_start", "artist", "song"], "left").select(
        "week_start",
        "artist",
        "song",
        "plays",
        F.coalesce("plays_prev", F.lit(0)).cast("bigint").alias("plays_prev"),
    ).withColumn("growth", (F.col("plays") - F.col("plays_prev")).cast("bigint"))
    ranked = top_n_per_group(
        grown,
        ["week_start"],
        n,
        [F.col("growth").desc(), F.col("artist").asc(), F.col("song").asc()],
        salt_cols=["artist", "song"],
    )
    return ranked.select("week_start", "rank", "artist", "song", "plays", "plays_prev", "growth")


def repeat_listens(spark: SparkSession, source_dir: str, min_plays: int = 3) -> DataFrame:
    """Users who played the same song at least ``min_plays`` times in one UTC day."""
    return (
        plays(_log(spark, source_dir), require_song=True)
        .select("user_id", "artist", "song", utc_date().alias("play_date"), "ts")
        .groupBy("user_id", "artist", "song", "play_date")
        .agg(_count().alias("plays"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
        .where(F.col("plays") >= min_plays)
        .select(
            "user_id",
            "artist",
            "song",
            "play_date",
            "plays",
            utc_time_of(F.col("_first")).alias("first_at"),
            utc_time_of(F.col("_last")).alias("last_at"),
        )
    )


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per daily log file: its rows, rows from earlier days and the latest delay in days."""
    log = _log(spark, source_dir)
    found = F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1)
    file_date = F.when(found != "", F.to_date(found))
    days_late = F.datediff(F.col("file_date"), utc_date())
    return (
        log.select("log_file", file_date.alias("file_date"), "ts")
        .withColumn("_late", F.when(days_late > 0, days_late))
        .groupBy("log_file", "file_date")
        .agg(
            _count().alias("rows"),
            F.count("_late").cast("bigint").alias("late_rows"),
            F.coalesce(F.max("_late"), F.lit(0)).cast("int").alias("max_days_late"),
        )
    )


# -- reference SQL (DuckDB) stating what each report returns -------------------

TOP_SONGS_SQL = with_events(rf"""
, g AS (SELECT artist, song, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM pls GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist, song) AS INTEGER) AS rank, artist, song, plays, listeners
FROM g ORDER BY plays DESC, artist, song LIMIT 10
""")

TOP_ARTISTS_SQL = with_events(rf"""
, g AS (SELECT artist, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song) AS songs
        FROM pl WHERE artist IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist) AS INTEGER) AS rank, artist, plays, listeners, songs
FROM g ORDER BY plays DESC, artist LIMIT 10
""")

PLAYS_BY_HOUR_SQL = with_events(rf"""
, g AS (SELECT CAST(hour({_t()}) AS INTEGER) AS hour, count(*) AS plays, count(DISTINCT user_id) AS listeners
        FROM pl GROUP BY 1)
SELECT CAST(h.range AS INTEGER) AS hour, coalesce(plays, 0) AS plays, coalesce(listeners, 0) AS listeners
FROM range(24) h LEFT JOIN g ON g.hour = h.range
""")

PLAYS_BY_WEEKDAY_SQL = with_events(rf"""
SELECT CAST(dayofweek({_t()}) AS INTEGER) AS weekday, level, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM pl GROUP BY 1, 2
""")

DAILY_ACTIVE_USERS_SQL = with_events(rf"""
SELECT {_d()} AS activity_date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM sev GROUP BY 1
""")

WEEKLY_ACTIVE_USERS_SQL = with_events(rf"""
, w AS (SELECT {_wk(_d())} AS week_start, user_id, page FROM sev),
firsts AS (SELECT {_wk(_d('min(ts)'))} AS week_start, user_id FROM sev GROUP BY user_id),
nu AS (SELECT week_start, count(*) AS new_users FROM firsts GROUP BY 1)
SELECT w.week_start, count(DISTINCT user_id) AS active_users, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(max(nu.new_users), 0) AS new_users
FROM w LEFT JOIN nu USING (week_start) GROUP BY 1
""")

PLAYS_BY_LEVEL_DAILY_SQL = with_events(rf"""
SELECT {_d()} AS play_date, level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       coalesce(sum(length), 0.0) AS seconds
FROM pl GROUP BY 1, 2
""")

TOP_ARTIST_PER_LOCATION_SQL = with_events(rf"""
, g AS (SELECT location, artist, count(*) AS artist_plays FROM pl
        WHERE location IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY artist_plays DESC, artist) AS rn,
             sum(artist_plays) OVER (PARTITION BY location) AS location_plays FROM g)
SELECT location, artist, artist_plays, CAST(location_plays AS BIGINT) AS location_plays FROM r WHERE rn = 1
""")

PLAYS_BY_PLATFORM_SQL = with_events(rf"""
SELECT CASE WHEN user_agent IS NULL THEN 'unknown'
            WHEN contains(user_agent, 'iPhone') THEN 'iPhone'
            WHEN contains(user_agent, 'iPad') THEN 'iPad'
            WHEN contains(user_agent, 'Android') THEN 'Android'
            WHEN contains(user_agent, 'Windows') THEN 'Windows'
            WHEN contains(user_agent, 'Macintosh') THEN 'Mac'
            WHEN contains(user_agent, 'Linux') THEN 'Linux'
            ELSE 'other' END AS platform,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM pl GROUP BY 1
""")

USER_LISTENING_SUMMARY_SQL = with_events(rf"""
SELECT user_id, count(*) AS plays,
       count(DISTINCT CASE WHEN artist IS NOT NULL AND song IS NOT NULL THEN (artist, song) END) AS distinct_songs,
       count(DISTINCT artist) AS distinct_artists, sum(length) AS seconds,
       {_t('min(ts)')} AS first_play, {_t('max(ts)')} AS last_play, count(DISTINCT {_d()}) AS active_days
FROM pl GROUP BY 1
""")

USER_TOP_ARTIST_SQL = with_events(rf"""
, g AS (SELECT user_id, artist, count(*) AS artist_plays FROM pl WHERE artist IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY artist_plays DESC, artist) AS rn,
             sum(artist_plays) OVER (PARTITION BY user_id) AS total FROM g)
SELECT user_id, artist, artist_plays, artist_plays / total AS share FROM r WHERE rn = 1
""")

ERROR_RATE_DAILY_SQL = with_events(rf"""
SELECT {_d()} AS activity_date, count(*) AS events, count(*) FILTER (WHERE status = 404) AS errors,
       (count(*) FILTER (WHERE status = 404)) / count(*) AS error_share,
       count(*) FILTER (WHERE status = 404 AND user_id IS NOT NULL
                        AND NOT regexp_matches(user_id, '^[ \t\n\r\f\v]*$')) AS user_errors
FROM ev GROUP BY 1
""")

AD_EXPOSURE_SQL = with_events(rf"""
SELECT user_id, {_d()} AS activity_date, count(*) FILTER (WHERE page = 'Ad Shown') AS ads,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       CASE WHEN count(*) FILTER (WHERE page = 'NextSong') > 0
            THEN (count(*) FILTER (WHERE page = 'Ad Shown')) / (count(*) FILTER (WHERE page = 'NextSong')) END
            AS ads_per_play
FROM sev WHERE level = 'free' AND page IN ('Ad Shown', 'NextSong') GROUP BY 1, 2
""")

PLAYS_BY_STATE_SQL = with_events(rf"""
SELECT regexp_extract(location, '.*, (.*)$', 1) AS state, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, count(DISTINCT location) AS locations
FROM pl WHERE location IS NOT NULL AND contains(location, ', ') GROUP BY 1
""")

LISTENING_BY_GENDER_LEVEL_SQL = with_events(rf"""
SELECT gender, level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       coalesce(sum(length), 0.0) AS seconds, coalesce(sum(length), 0.0) / count(DISTINCT user_id) AS seconds_per_listener
FROM pl GROUP BY 1, 2
""")

USER_SONG_AFFINITY_SQL = with_events(rf"""
SELECT user_id, artist, song, count(*) AS plays, count(DISTINCT {_d()}) AS active_days, {_t('max(ts)')} AS last_played
FROM pls GROUP BY 1, 2, 3
""")

NEW_USERS_PER_DAY_SQL = with_events(rf"""
, u AS (SELECT user_id, min(ts) AS first_ts, min(registration) AS reg
        FROM listen_log WHERE user_id IS NOT NULL AND NOT regexp_matches(user_id, '^[ \t\n\r\f\v]*$') GROUP BY 1)
SELECT {_d('first_ts')} AS first_date, count(*) AS new_users,
       median((first_ts - reg) / 86400000.0) AS median_days_since_registration
FROM u GROUP BY 1
""")

SESSION_SUMMARY_SQL = with_events(rf"""
SELECT session_id,
       min(CASE WHEN user_id IS NOT NULL AND NOT regexp_matches(user_id, '^[ \t\n\r\f\v]*$') THEN user_id END) AS user_id,
       {_t('min(ts)')} AS started_at, {_t('max(ts)')} AS ended_at, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS seconds, max(item_in_session) AS max_item
FROM ev GROUP BY 1
""")

UPGRADE_FUNNEL_SQL = with_events(rf"""
, u AS (SELECT {_d()} AS activity_date, user_id,
               min(ts) FILTER (WHERE page = 'Upgrade') AS first_view,
               max(ts) FILTER (WHERE page = 'Submit Upgrade') AS last_submit
        FROM sev GROUP BY 1, 2)
SELECT activity_date, count(*) AS viewers, count(*) FILTER (WHERE last_submit >= first_view) AS converters,
       (count(*) FILTER (WHERE last_submit >= first_view)) / count(*) AS conversion
FROM u WHERE first_view IS NOT NULL GROUP BY 1
""")

CHURNED_USERS_SQL = with_events(rf"""
, c AS (SELECT user_id, min(ts) AS cts FROM sev WHERE page = 'Cancel Done' GROUP BY 1),
cl AS (SELECT c.user_id, c.cts, min(s.level) AS level FROM c JOIN sev s
       ON s.user_id = c.user_id AND s.ts = c.cts AND s.page = 'Cancel Done' GROUP BY 1, 2)
SELECT cl.user_id, {_t('cl.cts')} AS cancelled_at, cl.level,
       count(*) FILTER (WHERE s.ts < cl.cts AND s.page = 'NextSong') AS plays_before,
       count(DISTINCT CASE WHEN s.ts < cl.cts THEN {_d('s.ts')} END) AS active_days_before,
       count(*) FILTER (WHERE s.ts > cl.cts) AS events_after
FROM cl JOIN sev s ON s.user_id = cl.user_id GROUP BY cl.user_id, cl.cts, cl.level
""")

RETENTION_COHORTS_SQL = with_events(rf"""
, uw AS (SELECT DISTINCT user_id, {_wk(_d())} AS week FROM listen_log
         WHERE user_id IS NOT NULL AND NOT regexp_matches(user_id, '^[ \t\n\r\f\v]*$')),
co AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY 1),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT co.cohort_week, CAST((uw.week - co.cohort_week) / 7 AS INTEGER) AS week_offset, max(sz.cohort_size) AS cohort_size,
       count(*) AS active_users
FROM uw JOIN co USING (user_id) JOIN sz USING (cohort_week) GROUP BY 1, 2
""")

SONG_POPULARITY_TREND_SQL = with_events(rf"""
, d AS (SELECT artist, song, {_d()} AS play_date, count(*) AS plays FROM pls GROUP BY 1, 2, 3)
SELECT a.artist, a.song, a.play_date, a.plays, CAST(sum(b.plays) AS BIGINT) AS plays_7d
FROM d a JOIN d b ON a.artist = b.artist AND a.song = b.song
 AND b.play_date BETWEEN a.play_date - INTERVAL 6 DAY AND a.play_date
GROUP BY 1, 2, 3, 4
""")

TRENDING_SONGS_SQL = with_events(rf"""
, w AS (SELECT {_wk(_d())} AS week_start, artist, song, count(*) AS plays FROM pls GROUP BY 1, 2, 3),
g AS (SELECT a.week_start, a.artist, a.song, a.plays, coalesce(b.plays, 0) AS plays_prev,
             a.plays - coalesce(b.plays, 0) AS growth
      FROM w a LEFT JOIN w b ON b.artist = a.artist AND b.song = a.song AND b.week_start = a.week_start - INTERVAL 7 DAY),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, artist, song) AS INTEGER) AS rank FROM g)
SELECT week_start, rank, artist, song, plays, plays_prev, growth FROM r WHERE rank <= 10
""")

REPEAT_LISTENS_SQL = with_events(rf"""
SELECT user_id, artist, song, {_d()} AS play_date, count(*) AS plays, {_t('min(ts)')} AS first_at, {_t('max(ts)')} AS last_at
FROM pls GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3
""")

LATE_ARRIVALS_REPORT_SQL = r"""
WITH f AS (SELECT log_file, CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
                  CAST(make_timestamp(ts * 1000) AS DATE) AS d FROM listen_log)
SELECT log_file, file_date, count(*) AS rows, count(*) FILTER (WHERE d < file_date) AS late_rows,
       CAST(coalesce(max(CASE WHEN d < file_date THEN file_date - d END), 0) AS INTEGER) AS max_days_late
FROM f GROUP BY 1, 2
"""
