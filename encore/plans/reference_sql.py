"""Shared pieces of the DuckDB reference SQL that the jobs are tested against.

The reference SQL states, in plain SQL over the raw tables (registered as
views named ``listen_log``, ``song_catalog``, ...), what each job returns.
It is written for DuckDB so that it is an independent engine.
"""

# Distinct events (delivery columns dropped) and plays by signed-in users.
EVENTS_CTE = r"""
ev AS (SELECT DISTINCT * EXCLUDE (log_file, file_time) FROM listen_log),
sev AS (SELECT * FROM ev WHERE user_id IS NOT NULL AND NOT regexp_matches(user_id, '^[ \t\n\r\f\v]*$')),
pl AS (SELECT * FROM sev WHERE page = 'NextSong'),
pls AS (SELECT * FROM pl WHERE artist IS NOT NULL AND song IS NOT NULL)
"""


def with_events(body: str) -> str:
    """Prefix ``body`` with the event CTEs (``ev``, ``sev``, ``pl``, ``pls``)."""
    return "WITH " + EVENTS_CTE + body


def utc_ts(ms: str = "ts") -> str:
    return f"make_timestamp(({ms}) * 1000)"


def utc_date(ms: str = "ts") -> str:
    return f"CAST(make_timestamp(({ms}) * 1000) AS DATE)"


def week_monday(date_expr: str) -> str:
    return f"CAST(date_trunc('week', {date_expr}) AS DATE)"


def blank_sql(c: str) -> str:
    return f"regexp_matches({c}, '^[ \\t\\n\\r\\f\\v]*$')"


def clean_string_sql(c: str, width: int) -> str:
    """The string load rule: blank to null, then the longest prefix of at most ``width`` UTF-8 bytes."""
    cut = f"left({c}, CAST(list_max(list_filter(range(0, {width} + 1), lambda k: strlen(left({c}, k)) <= {width})) AS BIGINT))"
    return f"CASE WHEN {c} IS NULL OR {blank_sql(c)} THEN NULL WHEN strlen({c}) <= {width} THEN {c} ELSE {cut} END"


def staged_events_sql(source: str = "listen_log") -> str:
    """SELECT list producing ``staging_events`` rows from the activity log."""
    from encore.schemas import STAGING_EVENTS

    parts = []
    for c in STAGING_EVENTS.columns:
        n = c.name
        if c.width is not None:
            parts.append(f"{clean_string_sql(n, c.width)} AS {n}")
        elif n == "user_id":
            parts.append(f"CAST(CASE WHEN {blank_sql(n)} THEN NULL ELSE {n} END AS INTEGER) AS {n}")
        elif n == "length":
            parts.append(f"CAST(trunc({n}) AS DECIMAL(18,0)) AS {n}")
        elif n == "registration":
            parts.append(f"CAST(trunc({n}) AS BIGINT) AS {n}")
        elif n == "ts":
            parts.append(f"make_timestamp({n} * 1000) AS {n}")
        else:
            parts.append(f"CAST({n} AS INTEGER) AS {n}")
    return f"SELECT {', '.join(parts)} FROM {source}"


def staged_songs_sql(source: str = "song_catalog") -> str:
    """SELECT list producing ``staging_songs`` rows from the catalogue."""
    from encore.schemas import STAGING_SONGS

    parts = []
    for c in STAGING_SONGS.columns:
        n = c.name
        if c.width is not None:
            parts.append(f"{clean_string_sql(n, c.width)} AS {n}")
        elif n in ("artist_latitude", "artist_longitude", "duration"):
            parts.append(f"CAST(trunc({n}) AS DECIMAL(18,0)) AS {n}")
        else:
            parts.append(f"CAST({n} AS INTEGER) AS {n}")
    return f"SELECT {', '.join(parts)} FROM {source}"
