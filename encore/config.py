"""Session-level settings the jobs read: warehouse and checkpoint locations."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

WAREHOUSE_DATABASE = "music_warehouse"


def _join(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *parts])


def warehouse_root(spark: SparkSession, database: str = WAREHOUSE_DATABASE) -> str:
    """Folder that holds the warehouse tables: ``<spark.sql.warehouse.dir>/<database>.db``.

    The warehouse folder is a cluster setting on shared storage, so every
    executor can read and write it.
    """
    base = spark.conf.get("spark.sql.warehouse.dir")
    return _join(base, f"{database}.db")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints: ``spark.checkpoint.dir`` as the cluster names it.

    When the session has none (a bare local session), a ``_checkpoints``
    folder inside the warehouse folder is used, which is shared storage too.
    The folder is also registered with the SparkContext, so
    ``DataFrame.checkpoint()`` writes there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = configured or _join(warehouse_root(spark), "_checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def checkpoint_location(spark: SparkSession, name: str) -> str:
    """A named folder under the checkpoint root, e.g. for one streaming query."""
    return _join(checkpoint_root(spark), name)


def source_table_path(source_dir: str, name: str) -> str:
    """Path of one raw table inside a source folder."""
    return os.path.join(source_dir, f"{name}.parquet") if "://" not in source_dir else _join(
        source_dir, f"{name}.parquet"
    )
