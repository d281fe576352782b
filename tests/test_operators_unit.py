"""Operators on small frames built here, including the odd cases (NULL, NaN, ties, constants)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabulon.functions.stats import group_quantiles, quantiles
from tabulon.operators import charts, cleaning, clustering, correlation, profiling


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(
        [(12.0, None), (4.0, "blue"), (30.0, "red"), (None, "green"), (6.0, "blue"), (8.0, "blue")], "height double, colour string"
    )


def test_fill_replaces_gaps_by_mean_median_and_mode(df):
    heights = lambda how: sorted(r.height for r in cleaning.fill_missing(df, how).collect())
    assert heights("mean") == [4.0, 6.0, 8.0, 12.0, 12.0, 30.0]
    assert heights("median") == [4.0, 6.0, 8.0, 8.0, 12.0, 30.0]
    assert heights("mode") == [4.0, 4.0, 6.0, 8.0, 12.0, 30.0]
    assert sorted(r.colour for r in cleaning.fill_missing(df, "mode").collect()) == ["blue"] * 4 + ["green", "red"]


def test_nan_counts_as_missing(spark):
    d = spark.createDataFrame([(float("nan"),), (2.0,), (4.0,)], "v double")
    assert sorted(r.v for r in cleaning.fill_missing(d, "mean").collect()) == [2.0, 3.0, 4.0]
    assert cleaning.drop_missing(d).count() == 2
    rep = cleaning.missing_report(d).collect()[0]
    assert (rep.missing, rep.n_rows) == (1, 3)


def test_iqr_drops_rows_beyond_the_fences_and_gaps(df):
    assert quantiles(df, ["height"], [0.25, 0.5, 0.75])["height"] == [6.0, 8.0, 12.0]
    assert sorted(r.height for r in cleaning.remove_outliers(df, "iqr", ["height"]).collect()) == [4.0, 6.0, 8.0, 12.0]


def test_quantiles_of_more_values_than_a_sketch_holds(spark):
    """Half the rows hold one value; the others are all different."""
    n = 400_001
    d = spark.range(n).select(F.when(F.col("id") % 2 == 0, F.lit(1e5)).otherwise(F.pmod(F.col("id") * 7919, F.lit(n)).cast("double")).alias("v"))
    values = np.array([1e5 if i % 2 == 0 else float(i * 7919 % n) for i in range(n)])
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]
    assert quantiles(d, ["v"], probs)["v"] == pytest.approx(list(np.quantile(values, probs)), rel=1e-12)


def test_zscore_constant_column_removes_all(spark):
    d = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "v double")
    assert cleaning.remove_outliers(d, "zscore").count() == 0
    assert cleaning.remove_outliers(d, "iqr").count() == 3


def test_dedup_nan_and_null_equal(spark):
    d = spark.createDataFrame([(1, None), (1, None), (2, float("nan")), (2, float("nan")), (2, 0.0)], "a bigint, b double")
    assert cleaning.drop_duplicates(d).count() == 3


def test_unknown_strategy_and_method_raise(df):
    with pytest.raises(ValueError):
        cleaning.fill_missing(df, "average")
    with pytest.raises(ValueError):
        cleaning.remove_outliers(df, "mad")
    with pytest.raises(ValueError):
        charts.histogram(df, "missing_column")


def test_histogram_constant_and_empty(spark):
    d = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = charts.histogram(d, "v").collect()
    assert [(r.bin, r.lo, r.hi, r.value) for r in rows] == [(0, 2.5, 3.5, 2)]
    with pytest.raises(ValueError):
        charts.histogram(spark.createDataFrame([(None,)], "v double"), "v")
    with pytest.raises(ValueError):
        charts.histogram(spark.createDataFrame([(1.0,), (float("inf"),)], "v double"), "v")


def test_histogram_counts_match_numpy(spark):
    import numpy as np

    vals = [float((i * 37) % 101) / 3 for i in range(997)] + [0.0, 50.0]
    d = spark.createDataFrame([(v,) for v in vals], "v double")
    got = sorted((r.bin, r.value) for r in charts.histogram(d, "v").collect())
    counts, _ = np.histogram(np.array(vals), bins="auto")
    assert [c for _, c in got] == counts.tolist()


def test_box_whiskers_and_outliers(spark):
    d = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]], "v double")
    row = charts.box(d, ["v"]).collect()[0]
    assert (row.min, row.max, row.outlier_count) == (1.0, 9.0, 1)
    assert [r.value for r in charts.box_outliers(d, ["v"]).collect()] == [100.0]


def test_correlation_constant_column_undefined(spark):
    d = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "a double, b double, c double")
    cells = {(r.x, r.y): r.value for r in correlation.heatmap(d, ["a", "b", "c"]).collect()}
    assert ("a", "c") not in cells and ("c", "c") not in cells
    assert cells[("a", "a")] == 1.0 and cells[("a", "b")] == pytest.approx(cells[("b", "a")])


def test_line_positions_distributed(spark):
    d = spark.createDataFrame([(float(i % 17), float(i)) for i in range(200)], "x double, y double").repartition(5)
    rows = charts.line(d, "x", "y").collect()
    got = [(r.pos, r.x, r.y) for r in sorted(rows, key=lambda r: r.pos)]
    want = [(i + 1, x, y) for i, (x, y) in enumerate(sorted((float(i % 17), float(i)) for i in range(200)))]
    assert got == want


def test_kmeans_planted_groups(spark):
    pts = [(i, 10.0 + (i % 5) * 0.1, 10.0) for i in range(30)] + [(100 + i, 50.0, 50.0 + (i % 3) * 0.1) for i in range(30)] + [
        (200 + i, 90.0 + (i % 4) * 0.1, 5.0) for i in range(30)
    ]
    d = spark.createDataFrame(pts, "id bigint, a double, b double")
    res = clustering.kmeans(d, ["a", "b"], k=3, n_init=2, keep=["id"])
    labels = {r.id: r.cluster for r in res.labelled.collect()}
    assert {labels[i] for i in range(30)} == {0} and {labels[200 + i] for i in range(30)} == {2}
    assert {labels[100 + i] for i in range(30)} == {1}
    with pytest.raises(ValueError):
        clustering.kmeans(d.limit(2), ["a", "b"], k=3)


def test_ward_rounds_and_single_merges_agree_with_a_plain_statement(spark):
    rng = np.random.default_rng(5)
    points = np.round(np.concatenate([rng.normal(m, s, (12, 2)) for m, s in ((0, 1), (4, 2), (9, 0.5))]), 2)
    d = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(points)] + [(99, *map(float, points[0]))], "id bigint, a double, b double")
    z = np.concatenate([points, points[:1]])
    z = (z - z.mean(axis=0)) / z.std(axis=0)
    groups = [[i] for i in range(len(z))]
    while len(groups) > 3:
        spread = lambda g: ((z[g] - z[g].mean(axis=0)) ** 2).sum()
        _, i, j = min((spread(a + b) - spread(a) - spread(b), i, j) for i, a in enumerate(groups) for j, b in enumerate(groups) if i < j)
        groups[i] += groups.pop(j)
    want = sorted(sorted(99 if i == len(points) else i for i in g) for g in groups)
    for frame, rest in ((d, 1000), (d.repartition(5), 12)):
        found = {}
        for r in clustering.ward(frame, ["a", "b"], k=3, keep=["id"], rest=rest).collect():
            found.setdefault(r.cluster, []).append(r.id)
        assert sorted(sorted(g) for g in found.values()) == want


def test_hash_sample_layout_independent_with_many_copies(spark):
    rows = [(1, "hot")] * 500 + [(i, "cold") for i in range(2, 60)]
    d = spark.createDataFrame(rows, "k bigint, t string")
    s = profiling.hash_sample(d, 40).collect()
    assert len(s) == 40
    assert profiling.hash_sample(d.repartition(7), 40).collect().__len__() == 40
    assert sorted(map(tuple, s)) == sorted(map(tuple, profiling.hash_sample(d.repartition(3), 40).collect()))


def test_planted_table_reproducible_with_groups_and_copies(spark):
    from tabulon.operators.synth import planted_customers

    a = planted_customers(spark, 3000, seed=7)
    b = planted_customers(spark, 3000, seed=7).repartition(5)
    ra, rb = sorted(map(tuple, a.collect()), key=repr), sorted(map(tuple, b.collect()), key=repr)
    assert ra == rb
    n = len(ra)
    assert n == 3000
    assert len(set(ra)) == 3000 - 30
    ages = [r[1] for r in ra]
    assert 0 < sum(v is None for v in ages) < 0.06 * n
    incomes = [r[2] for r in ra]
    assert min(incomes) >= 10.0 and all(round(v, 2) == v for v in incomes)


def test_clean_report_counts(df):
    out, rep = cleaning.clean(df, cleaning.CleanSpec(fill="drop", outliers="iqr", dedup=True))
    assert rep.steps == ["fill_drop", "outliers_iqr", "drop_duplicates"]
    assert rep.rows["input"] == 6 and rep.rows["fill_drop"] == 4
    assert rep.rows["outliers_iqr"] == out.count()
    out2, rep2 = cleaning.clean(df, cleaning.CleanSpec(fill="mean", outliers=None, dedup=False))
    assert rep2.rows == {"input": 6, "fill_mean": 6} and out2.count() == 6


@pytest.mark.parametrize("row_cost", [0, 1e9])
def test_ward_merges_from_grid_and_blocks_agree(spark, monkeypatch, row_cost):
    """Merges found in a grid (rows cost nothing) and in blocks (rows cost all) give the clusters of single merges."""
    rows = [(i, math.sin(i * 1.7) * (1 + i % 7), math.cos(i * 2.3) * (1 + i % 5)) for i in range(50)]
    frame = spark.createDataFrame(rows, "id int, a double, b double")
    want = {r["id"]: r["cluster"] for r in clustering.ward(frame, ["a", "b"], keep=["id"]).collect()}
    monkeypatch.setattr(clustering, "ROW_COST", row_cost)
    assert {r["id"]: r["cluster"] for r in clustering.ward(frame, ["a", "b"], keep=["id"], rest=25).collect()} == want


def test_correlation_with_awkward_column_names(spark):
    d = spark.createDataFrame([(1.0, 2.0, None), (2.0, 4.5, 1.0), (3.0, 5.5, 2.0), (4.0, 9.0, 2.5)], "`a.b` double, `it's` double, `c d` double")
    wide = {r.column_name: r for r in correlation.corr_wide(d, ["a.b", "it's", "c d"]).collect()}
    assert set(wide) == {"a.b", "it's", "c d"}
    assert wide["a.b"]["a.b"] == 1.0
    assert wide["a.b"]["it's"] == pytest.approx(wide["it's"]["a.b"])
    long = {(r.x, r.y) for r in correlation.heatmap(d, ["a.b", "it's", "c d"]).collect()}
    assert ("c d", "a.b") in long


def test_preview_nulls_nan_and_inf_also_nested(spark):
    rows = [(2, float("nan"), [1.0, float("inf")]), (1, float("-inf"), [float("nan")]), (3, 1.5, None)]
    d = spark.createDataFrame(rows, "id bigint, v double, arr array<double>")
    got = [(r.pos, r.id, r.v, r.arr) for r in profiling.preview(d, ["id"], 2).collect()]
    assert sorted(got) == [(1, 1, None, [None]), (2, 2, None, [1.0, None])]


def test_quantiles_of_groups_rank_values_once(spark):
    rows = [("a", float(v), None) for v in (4, 1, 3, 2)] + [("b", 5.0, 1.0), ("b", math.nan, 3.0)]
    found = group_quantiles(spark.createDataFrame(rows, "name string, x double, y double"), "name", ["x", "y"], [0.25, 0.5])
    assert {(r.name, r.column): r.quantiles for r in found.collect()} == {("a", "x"): [1.75, 2.5], ("b", "x"): [5.0, 5.0], ("b", "y"): [1.5, 2.0]}
    # ranked values meet the totals of the ranges before them, and the sizes of the groups
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 2


def test_quantiles_of_groups_with_odd_values(spark):
    """Infinite, missing and very large values, a column without any, and rows without a group."""
    inf, nan = math.inf, math.nan
    rows = [("a", v, None) for v in (inf, 1.0, 2.0, nan, None, 3.0, -inf)] + [("b", v, None) for v in (1e300, -1e300, 0.0, -0.0, 5e-324)] + [(None, 1.0, 1.0), ("c", None, 4.0)]
    found = group_quantiles(spark.createDataFrame(rows, "g string, v double, w double"), "g", ["v", "w"], [0.25, 0.5])
    assert {(r.g, r.column): r.quantiles for r in found.collect()} == {("a", "v"): [1.0, 2.0], ("b", "v"): [0.0, 0.0], ("c", "w"): [4.0, 4.0]}
