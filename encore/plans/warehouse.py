"""The warehouse: named tables in Spark's catalogue.

Each time a table is written anew, its rows go to a managed table of their own, its version
``<name>__<run>_<id>``, and the view ``<name>`` then shows that version.  So files that a reader holds never change, two
jobs can write at once, and other sessions find the tables as ``music_warehouse.<name>``.  An append
adds files to the version that the view shows; who holds the table keeps the rows it had.

A table stored in the order of its key is range-partitioned and sorted on it, so that readers skip
row groups by their smallest and largest values.  The fact is spread over buckets by its key, so a join on
the key reads it in place, without a shuffle.  Each task writes its own file for every bucket, so the write needs no shuffle either.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Iterable
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import WAREHOUSE_DATABASE, warehouse_root
from encore.schemas import TableSpec

_SHOWING = threading.Lock()  # Spark replaces a view in two steps


class Warehouse:
    """The tables of one database, whose files lie under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = WAREHOUSE_DATABASE):
        self.spark = spark
        self.database = database
        self.root = (root or warehouse_root(spark, database)).rstrip("/")
        self._run = re.sub(r"\W", "_", spark.sparkContext.applicationId).lower()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    # -- versions --------------------------------------------------------------
    def _current(self, name: str) -> str:
        """The version that a table shows."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)} ('version')").first()["value"]

    def _show(self, name: str, version: str) -> None:
        with _SHOWING:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} TBLPROPERTIES ('version' = '{version}') AS SELECT * FROM {self.qualified(version)}")

    def _version(self, version: str) -> DataFrame:
        table = self.spark.table(self.qualified(version))
        self.spark.catalog.refreshTable(self.qualified(version))  # so the next reader lists the files anew, and this one keeps its list
        return table

    def delete_old_versions(self, name: str) -> None:
        """Delete the files of all versions that this application wrote and that the table no longer shows.

        Whoever still holds one of them can no longer read it.  Versions that other applications wrote stay;
        ``SHOW TABLES`` lists them, and ``DROP TABLE`` removes one.
        """
        kept = self._current(name) if self.exists(name) else None
        for row in self.spark.sql(f"SHOW TABLES IN `{self.database}` LIKE '{name}__{self._run}_*'").collect():
            if row.tableName != kept:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(row.tableName)}")

    def count_files(self, name: str) -> int:
        """Data files of all stored versions of a table."""
        try:
            return self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{self.root}/{name}__*").select("path").count()
        except AnalysisException:  # no version has a folder
            return 0

    # -- table life cycle ----------------------------------------------------
    def drop(self, name: str) -> None:
        """Forget a table; a missing table is no error, and what readers hold stays readable until its versions are deleted."""
        with _SHOWING:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")

    def create(self, spec: TableSpec) -> None:
        """Create an empty table with the declared types; keep a table that exists."""
        if not self.exists(spec.name):
            columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
            self.write(self.spark.range(0).select(*columns).coalesce(1), spec.name)

    def drop_all(self, specs: Iterable[TableSpec]) -> None:
        for spec in specs:
            self.drop(spec.name)

    def create_all(self, specs: Iterable[TableSpec]) -> None:
        for spec in specs:
            self.create(spec)

    # -- writes --------------------------------------------------------------
    def write(
        self, df: DataFrame, name: str, mode: str = "overwrite", sort_by: Iterable[str] = (), bucket_by: Iterable[str] = (), buckets: int | None = None
    ) -> DataFrame:
        """Write ``df`` as table ``name``, or behind its rows with ``mode="append"``, and return the whole table.

        ``sort_by`` stores the rows in that order across files; ``bucket_by`` spreads them
        over ``buckets`` by hash, each file sorted.  ``df`` may read the table itself.
        """
        sort_by, bucket_by = list(sort_by), list(bucket_by)
        n = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if sort_by and not bucket_by:
            df = df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in sort_by]).sortWithinPartitions(*sort_by)
        if mode == "append" and self.exists(name):
            version = self._current(name)
            df.select(*self._version(version).columns).write.insertInto(self.qualified(version))
        else:
            version = f"{name}__{self._run}_{uuid4().hex}"
            writer = df.write.format("parquet").option("compression", "zstd")
            if bucket_by:
                writer = writer.bucketBy(n, *bucket_by).sortBy(*(sort_by or bucket_by))
            writer.saveAsTable(self.qualified(version))
            self._show(name, version)
        return self._version(version)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        return self.write(df, name, mode="append")

    # -- reads ---------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The table as it is now; later writes do not change the result."""
        if not self.exists(name):
            raise ValueError(f"no table {name} in {self.database}")
        return self._version(self._current(name))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table; 0 for an empty one."""
    counts = [t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, t in tables.items()]
    out = counts[0]
    for count in counts[1:]:
        out = out.union(count)
    return out
