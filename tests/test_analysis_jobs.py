import os

import numpy as np
import pytest

from tabulon.plans import analysis as jobs
from tests.conftest import check_against_sql, duck

CASES = [
    ("standardize_features", jobs.standardize_features, jobs.STANDARDIZED_SEGMENT_FEATURES_SQL),
    ("assign_to_centers", jobs.assign_to_centers, jobs.ASSIGN_GIVEN_CENTERS_SQL),
    ("cluster_summary", jobs.cluster_summary, jobs.CLASS_SUMMARY_SQL),
    ("calinski_harabasz", jobs.calinski_harabasz, jobs.CALINSKI_HARABASZ_CLASSES_SQL),
    ("davies_bouldin", jobs.davies_bouldin, jobs.DAVIES_BOULDIN_CLASSES_SQL),
    ("silhouette_sq", jobs.silhouette_sq, jobs.SILHOUETTE_SQ_CLASSES_SQL),
    ("silhouette_euclidean", jobs.silhouette_euclidean, jobs.SILHOUETTE_EUCLIDEAN_CLASSES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analysis_job_matches_sql(spark, name, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    check_against_sql(job(spark, d), duck(d), sql, digits=4)


def _segment_points(con):
    return np.array(
        con.sql(
            "SELECT annual_income, CAST(spending_score AS DOUBLE) FROM shoppers "
            "WHERE annual_income IS NOT NULL AND NOT isnan(annual_income) AND spending_score IS NOT NULL"
        ).fetchall()
    )


def test_kmeans_segments_is_a_fixed_point(spark, sf_dir):
    out = jobs.kmeans_segments(spark, sf_dir).collect()
    x = np.array([[r["annual_income"], r["spending_score"]] for r in out])
    lab = np.array([r["cluster"] for r in out])
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    assert sorted(set(lab)) == [0, 1, 2]
    cents = np.array([z[lab == c].mean(axis=0) for c in range(3)])
    assert [tuple(c) for c in cents] == sorted(tuple(c) for c in cents)
    d = ((z[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(z)), lab] <= d.min(axis=1) + 1e-9).all()
    assert len(out) == len(_segment_points(duck(sf_dir)))


def test_kmeans_centers_consistent(spark, sf_dir):
    rows = sorted(jobs.kmeans_centers(spark, sf_dir).collect(), key=lambda r: r["cluster"])
    assert [r["cluster"] for r in rows] == [0, 1, 2]
    assert sum(r["size"] for r in rows) == len(_segment_points(duck(sf_dir)))
    assert len({r["inertia"] for r in rows}) == 1 and rows[0]["inertia"] > 0


def _brute_dbscan(z, ids, eps, min_samples):
    n = len(z)
    d2 = ((z[:, None, :] - z[None, :, :]) ** 2).sum(axis=2)
    nb = d2 <= eps * eps
    core = nb.sum(axis=1) >= min_samples
    comp = -np.ones(n, dtype=int)
    c = 0
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for k in np.flatnonzero(nb[j] & core):
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    keys = {cc: min(ids[(comp == cc) & core]) for cc in range(c)}
    order = {cc: r for r, cc in enumerate(sorted(keys, key=lambda q: keys[q]))}
    label = np.array([order[comp[i]] if core[i] else -1 for i in range(n)])
    for i in range(n):
        if not core[i]:
            adj = [label[k] for k in np.flatnonzero(nb[i] & core)]
            if adj:
                label[i] = min(adj)
    return label, core


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_dbscan_matches_brute_force(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = duck(d).sql(
        "SELECT shopper_id, annual_income, CAST(spending_score AS DOUBLE) FROM shoppers "
        "WHERE annual_income IS NOT NULL AND NOT isnan(annual_income) AND spending_score IS NOT NULL"
    ).fetchall()
    ids = np.array([r[0] for r in rows])
    x = np.array([[r[1], r[2]] for r in rows])
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    want_label, want_core = _brute_dbscan(z, ids, 0.5, 5)
    want = sorted(zip(ids.tolist(), want_label.tolist(), want_core.tolist()))
    got = sorted((r["shopper_id"], r["cluster"], r["is_core"]) for r in jobs.dbscan_clusters(spark, d).collect())
    assert got == want


def test_pca_variance_and_scores(spark, sf_dir):
    con = duck(sf_dir)
    cols = ", ".join(jobs.PCA_FEATURES)
    cond = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in jobs.PCA_FEATURES)
    rows = con.sql(f"SELECT block_id, {cols} FROM housing_blocks WHERE {cond}").fetchall()
    x = np.array([r[1:] for r in rows])
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(z.T, bias=True))
    order = np.argsort(vals)[::-1]
    ratios = [round(v / vals.sum(), 4) for v in vals[order][:2]]
    got = sorted(jobs.pca_explained_variance(spark, sf_dir).collect())
    assert [r["explained_variance_ratio"] for r in got] == pytest.approx(ratios, abs=1e-4)
    comps = vecs[:, order].T[:2]
    for r in range(2):
        if comps[r][np.argmax(np.abs(comps[r]))] < 0:
            comps[r] = -comps[r]
    scores = z @ comps.T
    want = sorted((rows[i][0], round(scores[i, 0], 6), round(scores[i, 1], 6)) for i in range(len(rows)))
    have = sorted((r["block_id"], round(r["pc1"], 6), round(r["pc2"], 6)) for r in jobs.pca_projection(spark, sf_dir).collect())
    assert len(have) == len(want)
    for a, b in zip(have, want):
        assert a[0] == b[0] and a[1] == pytest.approx(b[1], abs=1e-5) and a[2] == pytest.approx(b[2], abs=1e-5)
