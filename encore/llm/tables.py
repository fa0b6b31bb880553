"""Reading a text table, and keeping an intermediate result where every executor can read it."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from encore.config import checkpoint_root, source_table_path


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_table_path(source_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read again.

    Later steps read the files instead of computing the rows anew, also after
    executors are lost.  Each call takes a new folder.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
