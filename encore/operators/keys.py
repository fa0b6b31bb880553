"""Dense, repeatable surrogate keys without a global sort in one task.

``row_number()`` over an unpartitioned window numbers rows in a single task,
and ``monotonically_increasing_id()`` changes with the partitioning.  Here
rows are numbered inside small ordered buckets (for instance one minute of
event time), and each bucket starts at the number of rows in all earlier
buckets.  The per-bucket counts form a small table (one row per bucket), so
its running sum is cheap; the big side is shuffled once, by bucket, and the
join with the offsets and the numbering window share that partitioning.

The result equals a global ``row_number() - 1`` in the given order, for any
partitioning of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NULL_BUCKET = -(2**63)
KEY_BUCKET = "_key_bucket"


def dealt_by_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    """Rows with their bucket, those of one bucket in one task.

    ``dense_key`` takes it from there without a shuffle, and so does any step between that groups by the bucket and other columns.
    """
    return df.withColumn(KEY_BUCKET, F.coalesce(bucket.cast("bigint"), F.lit(_NULL_BUCKET))).repartition(KEY_BUCKET)


def dense_key(
    df: DataFrame,
    key_name: str,
    order: Sequence[Column],
    bucket: Column | None = None,
    keys: Column | None = None,
) -> DataFrame:
    """Add ``key_name``: 0, 1, 2, ... in ``order``.

    With ``keys`` a row takes that many keys and gets the first of them.

    ``bucket`` must never decrease along ``order`` (e.g. the minute of the
    first order column); a null bucket sorts first.  Without one the rows have theirs from ``dealt_by_bucket``.
    """
    bucketed = df if bucket is None else df.withColumn(KEY_BUCKET, F.coalesce(bucket.cast("bigint"), F.lit(_NULL_BUCKET)))
    taken = F.count(F.lit(1)) if keys is None else F.sum(keys)
    counts = bucketed.groupBy(KEY_BUCKET).agg(taken.alias("_key_rows"))
    running = Window.orderBy(KEY_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        KEY_BUCKET,
        F.coalesce(F.sum("_key_rows").over(running), F.lit(0)).cast("bigint").alias("_key_offset"),
    )
    within = Window.partitionBy(KEY_BUCKET).orderBy(*order)
    if keys is None:
        place = F.row_number().over(within) - 1
    else:
        place = F.coalesce(F.sum(keys).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        bucketed.join(offsets, KEY_BUCKET)
        .withColumn(key_name, (place + F.col("_key_offset")).cast("bigint"))
        .drop(KEY_BUCKET, "_key_offset")
    )


def minute_bucket(ts: Column) -> Column:
    """Whole minutes since the epoch of a ``timestamp_ntz`` (null stays null)."""
    return F.timestamp_diff("MINUTE", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), ts)
