"""The activity log as events and plays.

An event is a log row with its delivery columns (``log_file``,
``file_time``) left out; rows equal in every other column are one event,
so a line repeated in a file or redelivered in a later file counts once.
A play is an event of page ``NextSong`` by a signed-in user (``user_id``
neither null nor blank).

Filters are applied before the de-duplication: a filter on the row's own
values keeps or drops all copies alike, and the smaller input shrinks the
de-duplicating shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import MILLIS_PER_DAY
from encore.functions.cleaning import epoch_millis_to_utc, is_blank

DELIVERY_COLUMNS = ("log_file", "file_time")
PLAY_PAGE = "NextSong"


def event_columns(log: DataFrame) -> list[str]:
    return [c for c in log.columns if c not in DELIVERY_COLUMNS]


def digest(rows: DataFrame, columns: Sequence[str]) -> Column:
    """A 128-bit digest of ``columns``, the same for values that compare as equal only."""

    def told(name: str) -> Column:
        value = F.col(name)
        if dict(rows.dtypes)[name] in ("double", "float"):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # zero has two signs
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.md5(F.concat(F.lit(""), *map(told, columns))))


def distinct_events(log: DataFrame, where: Column | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct event (delivery columns dropped), optionally filtered first.

    With ``columns`` a row has only those.  The others still tell events apart, but are shuffled as a short digest.
    """
    if where is not None:
        log = log.where(where)
    if columns is None:
        return log.select(*event_columns(log)).distinct()
    others = [c for c in event_columns(log) if c not in columns]
    return log.select(*columns, digest(log, others).alias("_others")).distinct().drop("_others")


def signed_in(user_id: str = "user_id") -> Column:
    """The event has a user: ``user_id`` neither null nor blank."""
    return F.col(user_id).isNotNull() & ~is_blank(F.col(user_id))


def is_play() -> Column:
    return (F.col("page") == PLAY_PAGE) & signed_in()


def plays(log: DataFrame, require_song: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct play events, or their ``columns``; with ``require_song`` only those naming artist and song."""
    cond = is_play()
    if require_song:
        cond = cond & F.col("artist").isNotNull() & F.col("song").isNotNull()
    return distinct_events(log, cond, columns)


def signed_in_events(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return distinct_events(log, signed_in(), columns)


def utc_time(ms: str = "ts") -> Column:
    """Event time as UTC wall clock (``timestamp_ntz``)."""
    return epoch_millis_to_utc(F.col(ms))


def utc_date(ms: str = "ts") -> Column:
    """UTC calendar date of the event, computed from epoch milliseconds alone."""
    return F.date_from_unix_date(F.floor(F.col(ms) / MILLIS_PER_DAY).cast("int"))
