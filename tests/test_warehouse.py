"""Tables keep their rows for those who read them, whoever writes next."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from encore.plans import  staging
from encore.plans.warehouse import Warehouse
from encore.schemas import STAGING_EVENTS
from tests.conftest import data_dir


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, root=str(tmp_path / "wh"), database=f"wh_{tmp_path.name}")


def test_held_results_appends_and_drops(spark, warehouse):
    first = warehouse.write(spark.range(5), "t")
    again = Warehouse(spark.newSession(), root=warehouse.root, database=warehouse.database)
    assert again.append(spark.range(5, 8), "t").count() == 8
    assert first.count() == 5
    warehouse.write(warehouse.read("t").where("id > 5"), "t")
    assert (first.count(), warehouse.read("t").count(), spark.table(warehouse.qualified("t")).count()) == (5, 2, 2)
    warehouse.drop("t")
    warehouse.drop("t")
    assert not warehouse.exists("t") and first.count() == 5
    with pytest.raises(ValueError, match="no table t"):
        warehouse.read("t")
    warehouse.create(STAGING_EVENTS)
    assert warehouse.read("staging_events").count() == 0


def test_only_old_versions_are_deleted(spark, warehouse):
    other = warehouse.write(spark.range(3), "t_other")
    first = warehouse.write(spark.range(5), "t")
    warehouse.write(spark.range(7), "t")
    warehouse.delete_old_versions("t")
    assert (warehouse.read("t").count(), other.count()) == (7, 3)
    with pytest.raises(Exception):
        first.count()
    warehouse.drop("t")
    assert warehouse.count_files("t") > 0
    warehouse.delete_old_versions("t")
    assert (warehouse.count_files("t"), warehouse.exists("t"), other.count()) == (0, False, 3)


def test_loading_lines_keeps_the_history(spark, warehouse):
    source = data_dir("sf0.001")
    history = staging.load_staging_events(spark, source, warehouse).count()
    loaded = staging.load_incoming_events(spark, source, Warehouse(spark.newSession(), root=warehouse.root, database=warehouse.database))
    assert warehouse.read("staging_events").count() == history + loaded.count()


def test_weekly_users_come_from_daily_sketches(spark, tmp_path):
    from encore.plans.approx import rollup_weekly_unique_users

    day = 86_400_000  # the fifth day of the epoch is a Monday
    rows = [(day * d, u) for d, u in ((4, "a"), (5, "a"), (5, "b"), (10, "c"), (11, "a"), (11, " "), (12, None))]
    spark.createDataFrame(rows, "ts long, user_id string").write.parquet(str(tmp_path / "listen_log.parquet"))
    found = rollup_weekly_unique_users(spark, str(tmp_path)).collect()
    assert {(str(r.week_start), r.active_days, round(r.users_estimate)) for r in found} == {("1970-01-05", 3, 3), ("1970-01-12", 1, 1)}


def test_buckets_are_written_where_the_rows_are(spark, warehouse):
    """Each of three tasks writes a file for both buckets, so no row is shuffled to be stored."""
    table = warehouse.write(spark.range(0, 600, 1, 3), "t", bucket_by=["id"], buckets=2)
    assert (warehouse.count_files("t"), table.count()) == (6, 600)
