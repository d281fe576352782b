import os

import pytest
from tabulon.plans import profiling as pjobs
from tests.conftest import duck


def _exact_quantile(sorted_vals, rank):
    return sorted_vals[min(max(rank, 1), len(sorted_vals)) - 1]


def test_approx_quartiles_within_rank_error(spark, sf_dir):
    import math

    con = duck(sf_dir)
    got = {r["column_name"]: r for r in pjobs.approx_quartiles(spark, sf_dir).collect()}
    for c in pjobs.HOUSING_FEATURES:
        vals = sorted(v for (v,) in con.sql(f"SELECT {c} FROM housing_blocks WHERE {c} IS NOT NULL AND NOT isnan({c})").fetchall())
        n = len(vals)
        for p, key in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            lo = _exact_quantile(vals, math.floor(p * n - 0.001 * n))
            hi = _exact_quantile(vals, math.ceil(p * n + 0.001 * n))
            assert lo <= got[c][key] <= hi


def test_approx_distinct_within_five_percent(spark, sf_dir):
    con = duck(sf_dir)
    got = {r["column_name"]: r["estimate"] for r in pjobs.approx_distinct_categories(spark, sf_dir).collect()}
    for t, c in [("file_lines", "session_id"), ("file_lines", "line"), ("operation_log", "file_name"), ("analysis_runs", "session_id")]:
        (exact,) = con.sql(f"SELECT count(DISTINCT {c}) FROM {t}").fetchall()[0]
        assert abs(got[f"{t}.{c}"] - exact) <= 0.05 * exact


def test_hash_sample_is_reproducible_sub_multiset(spark, sf_dir):
    from collections import Counter

    from tabulon.plans.common import read_table

    a = pjobs.hash_sample_rows(spark, sf_dir)
    rows_a = Counter(tuple(r) for r in a.collect())
    full = read_table(spark, sf_dir, "housing_blocks")
    shuffled = full.repartition(7).sortWithinPartitions("latitude")
    from tabulon.operators.profiling import hash_sample

    rows_b = Counter(tuple(r) for r in hash_sample(shuffled, 3000, 42).collect())
    assert rows_a == rows_b
    total = Counter(tuple(r) for r in full.collect())
    assert sum(rows_a.values()) == min(3000, sum(total.values()))
    assert all(total[k] >= v for k, v in rows_a.items())


def test_runs_of_one_session(spark, sf_dir):
    from tabulon.operators.history import runs_of_session
    from tabulon.plans.common import read_table

    con = duck(sf_dir)
    (sid,) = con.sql("SELECT session_id FROM analysis_runs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1").fetchall()[0]
    want = [r[0] for r in con.sql(
        f"SELECT run_id FROM analysis_runs WHERE session_id = '{sid}' ORDER BY created_at DESC, run_id DESC LIMIT 5"
    ).fetchall()]
    got = runs_of_session(read_table(spark, sf_dir, "analysis_runs"), sid, 5).orderBy("pos").collect()
    assert [r.run_id for r in got] == want and [r.pos for r in got] == list(range(1, len(want) + 1))
