"""Approximate and graph jobs against exact brute-force answers computed in Python."""

from __future__ import annotations

import collections
import math

import duckdb
import numpy as np

from encore.operators.graph import connected_components
from encore.plans import approx
from encore.plans.warehouse import Warehouse
from tests.conftest import data_dir

PLAYS_SQL = r"""
SELECT * FROM read_parquet('{path}')
WHERE page = 'NextSong' AND user_id IS NOT NULL AND NOT regexp_matches(user_id, '^[ \t\n\r\f\v]*$')
"""


def _plays(folder):
    path = f"{data_dir(folder)}/listen_log.parquet"
    return duckdb.sql(PLAYS_SQL.format(path=path)).fetchall(), duckdb.sql(
        f"SELECT * FROM read_parquet('{path}') LIMIT 0"
    ).columns


def test_listeners_estimate_within_5_percent(spark):
    rows, cols = _plays("sf0.01")
    a, u = cols.index("artist"), cols.index("user_id")
    exact = collections.defaultdict(set)
    for r in rows:
        if r[a] is not None:
            exact[r[a]].add(r[u])
    got = {r.artist: r.listeners_estimate for r in approx.approx_listeners_per_artist(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(exact)
    for k, users in exact.items():
        assert abs(got[k] - len(users)) <= 0.05 * len(users)
        if len(users) == 1:
            assert got[k] == 1


def test_heavy_hitters_bounds(spark):
    rows, cols = _plays("sf0.01")
    a, s = cols.index("artist"), cols.index("song")
    counts = collections.Counter((r[a], r[s]) for r in rows if r[a] is not None and r[s] is not None)
    n = sum(counts.values())
    got = {(r.artist, r.song): r.plays_estimate for r in approx.approx_heavy_hitter_songs(spark, data_dir("sf0.01")).collect()}
    for k, c in counts.items():
        if c >= 0.001 * n:
            assert k in got
        if c < 0.0005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.0001 * n


def test_heavy_hitters_take_one_pass_and_keep_names_apart(spark, tmp_path):
    """The songs are made up; two pairs have the same letters in a row."""
    pairs = [("ab", "c"), ("a", "bc"), ("1:é", "2:"), ("", "x")]
    rows = [("NextSong", "7", a, s) for n, (a, s) in enumerate(pairs, 1) for _ in range(10 * n)]
    spark.createDataFrame(rows, "page string, user_id string, artist string, song string").write.parquet(str(tmp_path / "listen_log.parquet"))
    found = approx.approx_heavy_hitter_songs(spark, str(tmp_path))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {tuple(r) for r in found.collect()} == {(*p, 10 * n) for n, p in enumerate(pairs, 1)}


def test_returning_listeners_within_5_percent(spark, tmp_path):
    path = f"{data_dir('sf0.01')}/listen_log.parquet"
    weeks = collections.defaultdict(set)
    for day, user in duckdb.sql(f"SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE), user_id FROM '{path}' WHERE trim(user_id) > ''").fetchall():
        weeks[day].add(user)
    wh = Warehouse(spark, root=str(tmp_path / "wh"), database=f"wh_{tmp_path.name}")
    found = approx.returning_listeners(spark, data_dir("sf0.01"), wh).collect()
    assert {(r.first_week, r.second_week) for r in found} == {(a, b) for a in weeks for b in weeks if a < b}
    for r in found:
        a, b = weeks[r.first_week], weeks[r.second_week]
        assert max(abs(r.users_both - len(a & b)), abs(r.users_either - len(a | b))) <= 0.05 * len(a | b)


def test_session_lengths_over_spans(spark, tmp_path):
    path = f"{data_dir('sf0.01')}/listen_log.parquet"
    sessions = duckdb.sql(
        "SELECT CAST(make_timestamp(min(ts) * 1000) AS DATE) AS d, count(*) AS n FROM "
        f"(SELECT DISTINCT * EXCLUDE (log_file, file_time) FROM ({PLAYS_SQL.format(path=path)})) GROUP BY session_id"
    ).fetchall()
    wh = Warehouse(spark, root=str(tmp_path / "wh"), database=f"wh_{tmp_path.name}")
    found = approx.session_length_rolling(spark, data_dir("sf0.01"), wh).collect()
    assert {(r.last_date, r.span_days) for r in found} == {(d, s) for d, _ in sessions for s in (1, 7, 28)} and len(found) == 3 * len({d for d, _ in sessions})
    for r in found:
        n = sorted(n for d, n in sessions if 0 <= (r.last_date - d).days < r.span_days)
        assert r.sessions == len(n)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = np.searchsorted(n, got, "left") + 1, np.searchsorted(n, got, "right")
            exact = math.ceil(q * len(n))
            assert low - 0.01 * len(n) <= exact <= high + 0.01 * len(n)


def test_session_quantiles_rank_error(spark):
    out = approx.session_length_quantiles(spark, data_dir("sf0.01")).first()
    per_session = duckdb.sql(
        "WITH p AS (SELECT DISTINCT * EXCLUDE (log_file, file_time) FROM read_parquet('{}') WHERE page = 'NextSong' "
        "AND user_id IS NOT NULL AND NOT regexp_matches(user_id, '^[ \\t\\n\\r\\f\\v]*$')) "
        "SELECT count(*) FROM p GROUP BY session_id".format(f"{data_dir('sf0.01')}/listen_log.parquet")
    ).fetchall()
    ns = sorted(x[0] for x in per_session)
    assert out.sessions == len(ns)
    for q, v in ((0.5, out.p50), (0.9, out.p90), (0.99, out.p99)):
        target = math.ceil(q * len(ns))
        ranks = [i + 1 for i, x in enumerate(ns) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(ns)


def test_sample_size_and_repeatability(spark):
    src = data_dir("sf0.01")
    first = approx.sample_plays(spark, src, seed=7).collect()
    second = approx.sample_plays(spark, src, seed=7).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    total = duckdb.sql(
        "SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (log_file, file_time) FROM read_parquet('{}') "
        "WHERE page = 'NextSong' AND user_id IS NOT NULL AND NOT regexp_matches(user_id, '^[ \\t\\n\\r\\f\\v]*$'))".format(
            f"{src}/listen_log.parquet"
        )
    ).fetchall()[0][0]
    expected = 0.01 * total
    assert abs(len(first) - expected) <= 5 * math.sqrt(expected)


def test_long_chain_of_links_is_one_component(spark):
    links = [(f"a{i + j:04d}", i) for i in range(300) for j in (0, 1)] + [("z", None)]
    found = connected_components(spark, spark.createDataFrame(links, "node string, via int"))
    assert {r.node: r.component for r in found.collect()} == {**{f"a{i:04d}": "a0000" for i in range(301)}, "z": "z"}
