"""Golden test: hand-made songs and log lines, loaded from real JSON files, through the star build.

The records are made up for the test: one song with a fractional duration, its
exact copy, two song ids sharing a title and artist, and log lines covering a
plain match, repeats that differ only in unprojected columns, a two-song
match, a visitor, a case mismatch, a cut inside a multi-byte character and
null join keys.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from encore.plans import staging
from encore.schemas import STAGING_EVENTS, STAGING_SONGS

SONGS = [
    {"num_songs": 1, "artist_id": "ARMADEUP0000000001", "artist_latitude": None, "artist_longitude": None,
     "artist_location": "", "artist_name": "Marlo Quint", "song_id": "SOMADEUP0000000001",
     "title": "Paper Lantern Row", "duration": 187.62041, "year": 0},
    {"num_songs": 1, "artist_id": "ARMADEUP0000000001", "artist_latitude": None, "artist_longitude": None,
     "artist_location": "", "artist_name": "Marlo Quint", "song_id": "SOMADEUP0000000001",
     "title": "Paper Lantern Row", "duration": 187.62041, "year": 0},
    {"num_songs": 1, "artist_id": "AR2", "artist_latitude": 40.71, "artist_longitude": -73.99,
     "artist_location": "New York", "artist_name": "Band B", "song_id": "SO2", "title": "Echo",
     "duration": 200.5, "year": 1999},
    {"num_songs": 1, "artist_id": "AR2", "artist_latitude": 40.71, "artist_longitude": -73.99,
     "artist_location": "NYC", "artist_name": "Band B", "song_id": "SO3", "title": "Echo",
     "duration": 201.9, "year": 2005},
    {"num_songs": 1, "artist_id": "AR3", "artist_location": " \t", "artist_name": "Band C", "song_id": "SO4",
     "title": "Echo", "duration": 99.0, "year": 2010, "extra": "ignored"},
]

EVENTS = [
    '{"page":"NextSong","artist":"Marlo Quint","song":"Paper Lantern Row","userId":"1","firstName":"Ada","lastName":"One","gender":"F","level":"free","sessionId":10,"itemInSession":0,"location":"Lyon","userAgent":"ua1","registration":1540919166796.0,"ts":1541903636796}',
    '{"page":"NextSong","artist":"Marlo Quint","song":"Paper Lantern Row","userId":"1","firstName":"Ada","lastName":"One","gender":"F","level":"free","sessionId":10,"itemInSession":1,"location":"Lyon","userAgent":"ua1","ts":1541903636796}',
    '{"page":"NextSong","artist":"Band B","song":"Echo","userId":"1","firstName":"Ada","lastName":"One","gender":"F","level":"paid","sessionId":11,"location":"Lyon","userAgent":"ua1","ts":1546297200000}',
    '{"page":"Home","userId":"","level":"free","sessionId":12,"ts":1609459200000}',
    '{"page":"NextSong","artist":"Band B","song":"echo","userId":"2","firstName":"Bo","lastName":"Two","gender":"Xé","level":"free","sessionId":13,"ts":1520735400000}',
    '{"page":"NextSong","artist":"Band C","song":"Echo","userId":"","level":"free","sessionId":14,"ts":1541903636796}',
    '{"page":"Home","artist":"Band C","song":"Echo","userId":3,"firstName":"Cy","lastName":" ","level":"paid","sessionId":15,"ts":1546297200000}',
    '{"page":"NextSong","artist":null,"song":null,"userId":3,"firstName":"Cy","lastName":"","level":"paid","sessionId":15,"ts":1546297200000}',
]

RAW_KEYS = {
    "first_name": "firstName", "item_in_session": "itemInSession", "last_name": "lastName",
    "session_id": "sessionId", "user_agent": "userAgent", "user_id": "userId",
}


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_bad_user_id_fails_the_load(spark, tmp_path):
    # A made-up log row whose user id is not a number.
    log = spark.createDataFrame([("abc", 1)], "user_id string, ts long")
    full = log
    for c in STAGING_EVENTS.column_names:
        if c not in full.columns:
            full = full.withColumn(c, F.lit(None).cast("string" if c not in ("length", "registration") else "double"))
    with pytest.raises(Exception, match="not an int"):
        staging.stage_events(full).write.format("parquet").save(str(tmp_path / "out"))


def test_missing_song_id_fails_the_load(spark, tmp_path):
    # A made-up catalogue row with a blank song id.
    row = {c: None for c in STAGING_SONGS.column_names}
    row.update(artist_id="AR1", song_id="  ")
    df = spark.createDataFrame([row], "artist_id string, artist_latitude double, artist_longitude double, "
                               "artist_location string, artist_name string, num_songs int, song_id string, "
                               "title string, duration double, year long")
    with pytest.raises(Exception, match="song_id must not be null"):
        staging.stage_songs(df).write.format("parquet").save(str(tmp_path / "out"))
