"""Quality scores and cluster counts against plain numpy statements of their definitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.operators import clustering
from tabulon.plans import analysis
from tabulon.sources.logs import ANALYSIS_SCHEMA, ServiceLogs


def plain_scores(x: np.ndarray, labels: np.ndarray) -> dict:
    names = np.unique(labels)
    if len(names) < 2 or len(x) <= len(names):
        return dict.fromkeys(("silhouette_score", "silhouette_sq", "calinski_harabasz_score", "davies_bouldin_score"))
    means = np.array([x[labels == k].mean(axis=0) for k in names])
    out = {}
    for name, power in (("silhouette_score", 1), ("silhouette_sq", 2)):
        apart = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2)) ** power
        scores = []
        for i, own in enumerate(labels):
            alike = labels == own
            a, b = apart[i, alike].sum() / max(alike.sum() - 1, 1), min(apart[i, labels == k].mean() for k in names if k != own)
            scores.append((b - a) / max(a, b) if alike.sum() > 1 and max(a, b) else 0)
        out[name] = np.mean(scores)
    within = sum(((x[labels == k] - m) ** 2).sum() for k, m in zip(names, means))
    between = sum((labels == k).sum() * ((m - x.mean(axis=0)) ** 2).sum() for k, m in zip(names, means))
    out["calinski_harabasz_score"] = between / (len(names) - 1) / (within / (len(x) - len(names))) if within else 1.0
    spread = [np.sqrt(((x[labels == k] - m) ** 2).sum(axis=1)).mean() for k, m in zip(names, means)]
    apart = np.sqrt(((means[:, None] - means) ** 2).sum(axis=2))
    out["davies_bouldin_score"] = np.mean([max((spread[i] + spread[j]) / apart[i, j] if apart[i, j] else 0 for j in range(len(names)) if j != i) for i in range(len(names))])
    return out


def test_cluster_counts_side_by_side(spark, small_dir):
    rows = analysis.compare_cluster_counts(spark, small_dir).collect()
    shoppers = spark.read.parquet(f"{small_dir}/shoppers.parquet").toPandas().dropna(subset=analysis.SEGMENT_FEATURES)
    x = shoppers[analysis.SEGMENT_FEATURES].to_numpy(float)
    mean, std = x.mean(axis=0), x.std(axis=0)
    z, inertia = (x - mean) / std, np.inf
    for k in range(2, 11):
        own = sorted((r for r in rows if r.k == k), key=lambda r: r.cluster)
        centers = (np.array([[r.center_annual_income, r.center_spending_score] for r in own]) - mean) / std
        assert len(own) == k and centers.tolist() == sorted(centers.tolist())
        apart = ((z[:, None] - centers) ** 2).sum(axis=2)
        labels = apart.argmin(axis=1)
        assert np.bincount(labels, minlength=k).tolist() == [r.size for r in own]
        assert np.allclose([z[labels == c].mean(axis=0) for c in range(k)], centers)
        assert own[0].inertia == pytest.approx(apart.min(axis=1).sum()) and own[0].inertia < inertia
        inertia, want = own[0].inertia, plain_scores(z, labels)
        want.pop("silhouette_sq")
        assert {name: own[0][name] for name in want} == {name: pytest.approx(v, abs=6e-5) for name, v in want.items()}
    runs = ServiceLogs(spark).read("analysis_runs", ANALYSIS_SCHEMA).where("method = 'kmeans' AND metrics_json LIKE '%silhouette_score%'")
    assert {f'{{"n_clusters": {k}, ' for k in range(2, 11)} <= {r.params_json.split('"columns"')[0] for r in runs.collect()}


def test_counts_need_enough_points(spark):
    few = spark.createDataFrame([(float(i % 4), 1.0) for i in range(20)], "a double, b double")
    with pytest.raises(ValueError, match="distinct points"):
        clustering.compare_counts(few, ["a", "b"], range(2, 6))
    assert [round(c.inertia, 6) for c in clustering.compare_counts(few, ["a", "b"], range(2, 5))][-1] == 0


def test_a_lloyd_step_reads_each_point_once_for_all_runs(spark, monkeypatch):
    def no_copies(*_):
        raise AssertionError("a point is copied for each run")

    x, w = np.random.default_rng(5).normal(0, 1, (200, 2)), np.arange(200) % 3 + 1
    runs = [[[-1.0, 0.0], [1.0, 0.0]], [[0.0, -1.0], [0.0, 1.0]], [[0.0, 0.0], [1e200, 1e200]]]
    points = spark.createDataFrame([(int(n), float(a), float(b)) for n, (a, b) in zip(w, x)], "w bigint, a double, b double").repartition(3)
    monkeypatch.setattr(F, "posexplode", no_copies)
    found = clustering._lloyd_all(points, ["a", "b"], runs)
    for r, run in enumerate(runs):
        apart = ((x[:, None] - np.array(run)) ** 2).sum(axis=2)
        label = apart.argmin(axis=1)
        assert set(found[r]) == set(label)
        for c, (mean, size, sse) in found[r].items():
            own = label == c
            assert mean == pytest.approx(np.average(x[own], axis=0, weights=w[own])) and size == w[own].sum() and sse == pytest.approx(w[own] @ apart[own, c])
