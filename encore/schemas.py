"""Declared types of the seven warehouse tables.

Each table lists its columns in declared order.  String columns carry their
width in UTF-8 bytes (the load cuts longer values to it), the required
columns are rejected when null, and each table names the key it is stored
ordered by.  A bare VARCHAR is 256 bytes wide and a bare DECIMAL is
decimal(18,0).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

DEFAULT_WIDTH = 256
WHOLE_DECIMAL = T.DecimalType(18, 0)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    sort_key: tuple[str, ...] = ()
    bucket_key: tuple[str, ...] = ()
    replicated: bool = False
    notes: str = ""
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(
                    c.name,
                    c.dtype,
                    True,
                    {"width": c.width} if c.width is not None else {},
                )
                for c in self.columns
            ]
        )

    @property
    def required_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}


def _s(name, width=DEFAULT_WIDTH, required=False):
    return Column(name, T.StringType(), width, required)


def _c(name, dtype, required=False):
    return Column(name, dtype, None, required)


STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        _s("artist"),
        _s("auth", 30),
        _s("first_name"),
        _s("gender", 2),
        _c("item_in_session", T.IntegerType()),
        _s("last_name"),
        _c("length", WHOLE_DECIMAL),
        _s("level", 15),
        _s("location"),
        _s("method", 8),
        _s("page", 20),
        _c("registration", T.LongType()),
        _c("session_id", T.IntegerType()),
        _s("song"),
        _c("status", T.IntegerType()),
        _c("ts", T.TimestampNTZType()),
        _s("user_agent"),
        _c("user_id", T.IntegerType()),
    ),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        _s("artist_id", 30, required=True),
        _c("artist_latitude", WHOLE_DECIMAL),
        _c("artist_longitude", WHOLE_DECIMAL),
        _s("artist_location"),
        _s("artist_name"),
        _c("num_songs", T.IntegerType()),
        _s("song_id", required=True),
        _s("title"),
        _c("duration", WHOLE_DECIMAL),
        _c("year", T.IntegerType()),
    ),
)

SONGPLAY = TableSpec(
    "songplay",
    (
        _c("songplay_id", T.LongType()),
        _c("start_time", T.TimestampNTZType()),
        _c("user_id", T.IntegerType()),
        _s("level", 15),
        _s("song_id"),
        _s("artist_id", 30),
        _c("session_id", T.IntegerType()),
        _s("location"),
        _s("user_agent"),
    ),
    sort_key=("songplay_id",),
    bucket_key=("songplay_id",),
)

USERS = TableSpec(
    "users",
    (
        _c("user_id", T.IntegerType(), required=True),
        _s("first_name"),
        _s("last_name"),
        _s("gender", 2),
        _s("level", 15),
    ),
    sort_key=("user_id",),
    replicated=True,
)

SONGS = TableSpec(
    "songs",
    (
        _s("song_id", required=True),
        _s("title"),
        _s("artist_id", 30),
        _c("year", T.IntegerType()),
        _c("duration", WHOLE_DECIMAL),
    ),
    sort_key=("song_id",),
    replicated=True,
)

ARTISTS = TableSpec(
    "artists",
    (
        _s("artist_id", 30, required=True),
        _s("name"),
        _s("location"),
        _c("latitude", WHOLE_DECIMAL),
        _c("longitude", WHOLE_DECIMAL),
    ),
    sort_key=("artist_id",),
    replicated=True,
)

TIME = TableSpec(
    "time",
    (
        _c("time_id", T.LongType()),
        _c("start_time", T.TimestampNTZType(), required=True),
        _c("hour", T.IntegerType(), required=True),
        _c("day", T.IntegerType(), required=True),
        _c("week", T.IntegerType(), required=True),
        _c("month", T.IntegerType(), required=True),
        _c("year", T.IntegerType(), required=True),
        _c("weekday", T.IntegerType(), required=True),
    ),
    sort_key=("start_time",),
    replicated=True,
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAY, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
TABLES = {t.name: t for t in ALL_TABLES}

# Staging columns that come from the raw log line as text in the incoming
# files, with the raw key each one is read from in the standard path list.
INCOMING_ID_COLUMNS = ("file_path", "line_no")

QUARANTINE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("verdict", T.StringType()),
    ]
)
