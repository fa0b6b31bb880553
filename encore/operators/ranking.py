"""Top-k and arg-max operators that stay distributed.

- ``top_n`` keeps the first ``n`` rows of a total order with a per-partition
  top-n and a final merge (Spark's take-ordered plan), then numbers them.
- ``top_n_per_group`` runs the top-n in two stages: first per group and salt
  bucket, then per group over at most ``n * salt`` candidates, so a huge
  group is never sorted in a single task.  The result is exact: the top n of
  a group are among the top n of its salt buckets.
- ``median_per_group`` sorts only the small buckets that hold a group's middle.
- ``argmax_per_group`` picks one row per group as a plain aggregate
  (``min`` over a struct of the ordering keys), which combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    n: int,
    order: Sequence[Column],
    salt_cols: Sequence[str],
    salt_buckets: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= n)


def argmax_per_group(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    tie_break: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per group, the row with the largest ``score``; ties to the smallest ``tie_break``.

    Returns the group columns, ``score``, ``tie_break`` and ``carry`` of the chosen row.
    """
    key = F.struct((-F.col(score)).alias("_neg"), *[F.col(c) for c in tie_break], *[F.col(c) for c in carry])
    best = df.groupBy(*group).agg(F.min(key).alias("_best"))
    return best.select(
        *group,
        (-F.col("_best._neg")).alias(score),
        *[F.col(f"_best.{c}").alias(c) for c in tie_break],
        *[F.col(f"_best.{c}").alias(c) for c in carry],
    )


def median_per_group(df: DataFrame, group: str, value: str, bucket: Column, name: str) -> DataFrame:
    """``(group, name)``: the exact median of the values that are not null, the mean of the middle two if their number is even.

    ``bucket`` must never fall as ``value`` rises.  Buckets are counted first, so that only the one or
    two with the middle values are sorted, and a large group never meets in one task.
    """
    rows = df.where(F.col(value).isNotNull()).select(group, value, bucket.alias("_bucket"))
    sizes = rows.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(group)
    end, total = F.sum("_n").over(whole.orderBy("_bucket")), F.sum("_n").over(whole)
    placed = sizes.select(group, "_bucket", (end - F.col("_n")).alias("_begin"), end.alias("_end"), F.floor((total - 1) / 2).alias("_low"), F.floor(total / 2).alias("_high"))
    middle = placed.where("_begin <= _high and _end > _low").drop("_end")
    at = F.col("_begin") + F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(value)) - 1
    return rows.join(middle, [group, "_bucket"]).withColumn("_at", at).where("_at between _low and _high").groupBy(group).agg(F.avg(value).alias(name))
