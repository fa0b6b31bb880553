"""Load jobs: raw activity log and song catalogue into the typed staging tables.

The load rules (blank to null, byte-width cuts, numbers cut toward zero,
epoch milliseconds to UTC) are applied in one projection, so a load is a
single map-only pass over the input with no shuffle.  A value that cannot
be converted raises inside the projection, which fails the write job as a
whole: no partial table is committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.cleaning import (
    blank_to_null,
    clean_string,
    epoch_millis_to_utc,
    is_blank,
    ranged_int,
    require_not_null,
    strict_int,
    toward_zero_decimal,
    toward_zero_long,
    was_truncated,
)
from encore.plans.reference_sql import staged_events_sql, staged_songs_sql
from encore.plans.warehouse import Warehouse
from encore.schemas import STAGING_EVENTS, STAGING_SONGS, Column as SpecColumn
from encore.sources import tables
from encore.sources.json_files import parse_song_documents, read_json_documents, read_json_lines_with_paths
from encore.sources.json_lines import PathEntry, parse_log_lines, read_path_list

_INT_KEEP = ("session_id", "item_in_session", "status")


def _staged_event_column(c: SpecColumn, src: Column) -> Column:
    if isinstance(c.dtype, T.StringType):
        return clean_string(src, c.width)
    if c.name == "user_id":
        return strict_int(blank_to_null(src.cast("string")), "user_id")
    if c.name in _INT_KEEP:
        return ranged_int(src, c.name)
    if c.name == "length":
        return toward_zero_decimal(src)
    if c.name == "registration":
        return toward_zero_long(src)
    if c.name == "ts":
        return epoch_millis_to_utc(src)
    raise ValueError(f"no load rule for {c.name}")


def stage_events(log: DataFrame, *keep: str) -> DataFrame:
    """Activity-log rows as ``staging_events`` rows: one out per row in, repeats kept.  Columns named in ``keep`` follow as they are."""
    return log.select(*[_staged_event_column(c, F.col(c.name)).alias(c.name) for c in STAGING_EVENTS.columns], *keep)


def stage_songs(catalog: DataFrame, *keep: str) -> DataFrame:
    """Catalogue rows as ``staging_songs`` rows; a missing artist or song id fails the job.  Columns named in ``keep`` follow as they are."""
    out = []
    for c in STAGING_SONGS.columns:
        src = F.col(c.name)
        if isinstance(c.dtype, T.StringType):
            value = clean_string(src, c.width)
        elif isinstance(c.dtype, T.DecimalType):
            value = toward_zero_decimal(src)
        else:
            value = ranged_int(src, c.name)
        if c.required:
            value = require_not_null(value, f"staging_songs.{c.name}")
        out.append(value.alias(c.name))
    return catalog.select(*out, *keep)


def staged_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_events(tables.listen_log(spark, source_dir))


def staged_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_songs(tables.song_catalog(spark, source_dir))


def events_from_files(spark: SparkSession, prefix: str, path_list: list[PathEntry]) -> DataFrame:
    """Log lines of the JSON files under ``prefix`` as ``staging_events`` rows; a line that cannot load fails the job, a blank one is skipped."""
    lines = read_json_lines_with_paths(spark, prefix, path_list).where("verdict != 'empty'")
    problem = F.concat_ws(" ", "verdict", F.lit("in"), "file_path")
    user_id = F.when(F.col("verdict").isin("malformed", "bad_value"), F.raise_error(problem).cast("int")).otherwise(F.col("user_id"))
    return lines.withColumn("user_id", user_id).select(*STAGING_EVENTS.column_names)


def songs_from_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Song documents under ``prefix`` as ``staging_songs`` rows; one that cannot load fails the job."""
    documents = read_json_documents(spark, prefix, STAGING_SONGS.column_names)
    numbers = {c.name: blank_to_null(c.name).cast("double") for c in STAGING_SONGS.columns if not isinstance(c.dtype, T.StringType)}
    return stage_songs(documents.withColumns(numbers))


# -- jobs -------------------------------------------------------------------


def load_staging_events(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the whole activity log into ``staging_events`` and return the table."""
    wh = warehouse or Warehouse(spark)
    return wh.write(staged_events(spark, source_dir), STAGING_EVENTS.name)


def load_staging_songs(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the whole song catalogue into ``staging_songs`` and return the table."""
    wh = warehouse or Warehouse(spark)
    return wh.write(staged_songs(spark, source_dir), STAGING_SONGS.name)


DEFAULT_CATALOG_PREFIX = "song_data/A/A/"


def scan_catalog_prefix(spark: SparkSession, source_dir: str, prefix: str = DEFAULT_CATALOG_PREFIX) -> DataFrame:
    """Stage only the catalogue files under one folder prefix, at any depth.

    The prefix test is a ``startswith`` on the file path, which Parquet
    receives as a pushed-down filter, so row groups outside the prefix are
    skipped; rows outside it are never converted and cannot fail the job.
    """
    catalog = tables.song_catalog(spark, source_dir).where(F.col("file_path").startswith(prefix))
    return stage_songs(catalog)


def staging_events_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staging column: staged nulls, values blanked by the load, values cut to width.

    One scan and one single-row aggregate; the 18 x 3 counters are then
    unpivoted into one row per column.
    """
    log = tables.listen_log(spark, source_dir)
    aggs = []
    for c in STAGING_EVENTS.columns:
        raw = F.col(c.name)
        staged = _staged_event_column(c, raw)
        text_like = isinstance(c.dtype, T.StringType) or c.name == "user_id"
        blanked = (raw.isNotNull() & is_blank(raw.cast("string"))) if text_like else F.lit(False)
        truncated = was_truncated(raw, c.width) if isinstance(c.dtype, T.StringType) else F.lit(False)
        aggs += [
            F.count_if(staged.isNull()).alias(f"{c.name}__null"),
            F.count_if(blanked).alias(f"{c.name}__blanked"),
            F.count_if(truncated).alias(f"{c.name}__truncated"),
        ]
    wide = log.agg(*aggs)
    stack_args = ", ".join(
        f"'{c.name}', `{c.name}__null`, `{c.name}__blanked`, `{c.name}__truncated`" for c in STAGING_EVENTS.columns
    )
    return wide.selectExpr(
        f"stack({len(STAGING_EVENTS.columns)}, {stack_args}) as (column_name, null_count, blanked_count, truncated_count)"
    ).select(
        "column_name",
        F.col("null_count").cast("bigint"),
        F.col("blanked_count").cast("bigint"),
        F.col("truncated_count").cast("bigint"),
    )


# -- newly landed raw lines ---------------------------------------------------

QUARANTINE_TABLE = "quarantine_lines"
PARSED_LINES_TABLE = "incoming_parsed_lines"


def parsed_incoming(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every incoming raw line with its verdict and, when loadable, its staging values."""
    path_list = read_path_list(tables.log_json_paths(spark, source_dir))
    return parse_log_lines(tables.incoming_log_lines(spark, source_dir), path_list)


def validate_incoming_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict per raw line: ok, empty, malformed, bad_value or no_ts."""
    return parsed_incoming(spark, source_dir).select("file_path", "line_no", "verdict")


def incoming_staging_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loadable incoming lines as staging rows named by ``file_path`` and ``line_no``."""
    return (
        parsed_incoming(spark, source_dir)
        .where(F.col("verdict") == "ok")
        .select("file_path", "line_no", *STAGING_EVENTS.column_names)
    )


def load_incoming_events(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the newly landed lines through the path list.

    Loadable lines are appended to ``staging_events``; every other line goes with its verdict to the
    ``quarantine_lines`` table.  Returns the loaded lines.
    """
    path_list = read_path_list(tables.log_json_paths(spark, source_dir))
    return take_lines(warehouse or Warehouse(spark), tables.incoming_log_lines(spark, source_dir), path_list)


def take_lines(wh: Warehouse, lines: DataFrame, path_list: list[PathEntry], mode: str = "overwrite") -> DataFrame:
    """Append loadable raw lines to ``staging_events``, put the others into quarantine, and return the loaded ones.

    ``mode`` says whether the quarantine is written anew or added to.
    """
    # Parse once: the verdicts and values are written, and both outputs read them back.
    parsed = wh.write(parse_log_lines(lines, path_list), PARSED_LINES_TABLE)
    wh.write(parsed.where(F.col("verdict") != "ok").select("file_path", "line_no", "line", "verdict"), QUARANTINE_TABLE, mode=mode)
    loaded = parsed.where(F.col("verdict") == "ok").select("file_path", "line_no", *STAGING_EVENTS.column_names)
    wh.append(loaded.select(*STAGING_EVENTS.column_names), STAGING_EVENTS.name)
    return loaded


# -- newly published song files -------------------------------------------------

SONG_QUARANTINE_TABLE = "quarantine_song_files"
PARSED_SONGS_TABLE = "incoming_parsed_songs"


def take_song_files(wh: Warehouse, files: DataFrame, mode: str = "overwrite") -> DataFrame:
    """Append loadable song files to ``staging_songs``, name the others and their fault in a quarantine table, and return the loaded ones."""
    parsed = wh.write(parse_song_documents(files).drop("content"), PARSED_SONGS_TABLE)
    wh.write(parsed.where(F.col("verdict") != "ok").select("file_path", F.col("verdict").alias("reason")), SONG_QUARANTINE_TABLE, mode=mode)
    loaded = parsed.where(F.col("verdict") == "ok").select("file_path", *STAGING_SONGS.column_names)
    wh.append(loaded.select(*STAGING_SONGS.column_names), STAGING_SONGS.name)
    return loaded


def load_incoming_songs(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the newly published song files; one that cannot load stops none of the others."""
    return take_song_files(warehouse or Warehouse(spark), tables.incoming_song_files(spark, source_dir))


# -- reference SQL (DuckDB) stating what each job returns ------------------------

LOAD_STAGING_EVENTS_SQL = staged_events_sql()
LOAD_STAGING_SONGS_SQL = staged_songs_sql()
SCAN_CATALOG_PREFIX_SQL = staged_songs_sql(
    "(SELECT * FROM song_catalog WHERE starts_with(file_path, 'song_data/A/A/'))"
)
