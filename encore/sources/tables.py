"""Readers for the raw tables the load jobs receive.

Each reader returns a lazy DataFrame over one Parquet table of a source
folder; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.config import source_table_path

LISTEN_LOG = "listen_log"
SONG_CATALOG = "song_catalog"
INCOMING_LOG_LINES = "incoming_log_lines"
INCOMING_SONG_FILES = "incoming_song_files"
LOG_JSON_PATHS = "log_json_paths"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_table_path(source_dir, name))


def listen_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The activity log: one row per logged line, with the daily file it came in."""
    return read_table(spark, source_dir, LISTEN_LOG)


def song_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The song catalogue: one row per published song file."""
    return read_table(spark, source_dir, SONG_CATALOG)


def incoming_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest log files as raw text lines."""
    return read_table(spark, source_dir, INCOMING_LOG_LINES)


def incoming_song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest song files, each as one raw text."""
    return read_table(spark, source_dir, INCOMING_SONG_FILES)


def log_json_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The path list that maps keys of a raw log line to staging columns."""
    return read_table(spark, source_dir, LOG_JSON_PATHS)
