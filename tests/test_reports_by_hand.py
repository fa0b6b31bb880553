"""Reports over the load and the built star, against counts made in plain Python or SQL."""

from __future__ import annotations

import pytest

from encore.plans import approx, staging
from encore.plans.warehouse import Warehouse
from encore.schemas import STAGING_EVENTS
from encore.sources import tables
from tests.conftest import data_dir, duck_for


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, root=str(tmp_path / "wh"), database=f"reports_{tmp_path.name}")


def test_profile_of_the_staged_log(spark):
    src = data_dir("odd")
    found = {r.column_name: (r.null_count, r.blanked_count, r.truncated_count) for r in staging.staging_events_profile(spark, src).collect()}
    raw = tables.listen_log(spark, src).collect()
    staged = staging.staged_events(spark, src).collect()
    expected = {}
    for c in STAGING_EVENTS.columns:
        texts = [r[c.name] for r in raw if isinstance(r[c.name], str)]
        blank = [t for t in texts if not t.strip(" \t\n\r\f\v")]
        cut = [t for t in texts if c.width and t.strip(" \t\n\r\f\v") and len(t.encode()) > c.width]
        expected[c.name] = (sum(r[c.name] is None for r in staged), len(blank), len(cut))
    assert found == expected
    assert any(n for _, n, _ in expected.values()) and any(n for _, _, n in expected.values())


def test_estimated_daily_users_within_5_percent(spark):
    src = data_dir("sf0.01")
    found = {(r.activity_date, r.level): r.users_estimate for r in approx.approx_daily_unique_users(spark, src).collect()}
    exact = duck_for(src).execute(r"""
        SELECT CAST(make_timestamp(ts * 1000) AS DATE), level, count(DISTINCT user_id) FROM listen_log
        WHERE user_id IS NOT NULL AND trim(user_id, E' \t\n\r\f\v') <> '' GROUP BY 1, 2""").fetchall()
    assert len(found) == len(exact)
    for date, level, users in exact:
        assert abs(found[date, level] - users) <= 0.05 * users
