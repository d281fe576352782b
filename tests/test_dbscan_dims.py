"""DBSCAN in 1, 3 and 4 dimensions against a brute-force statement, duplicates included."""

import numpy as np
import pytest

from tabulon.operators import clustering


def brute(z, ids, eps, min_samples):
    d2 = ((z[:, None, :] - z[None, :, :]) ** 2).sum(axis=2)
    nb = d2 <= eps * eps
    core = nb.sum(axis=1) >= min_samples
    n = len(z)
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


@pytest.mark.parametrize("dims,eps,min_samples", [(1, 0.15, 4), (3, 0.6, 5), (4, 0.9, 4)])
def test_dbscan_matches_brute_force(spark, dims, eps, min_samples):
    rng = np.random.default_rng(dims)
    blobs = [rng.normal(loc=c, scale=0.4, size=(120, dims)) for c in (0.0, 3.0, 6.0)]
    x = np.round(np.vstack(blobs + [rng.uniform(-2, 8, size=(40, dims))]), 2)
    x = np.vstack([x, x[:15]])  # exact copies of some rows
    ids = np.arange(len(x)) % (len(x) - 15)  # a copy shares its row id
    names = [f"f{i}" for i in range(dims)]
    df = spark.createDataFrame([(int(i), *map(float, row)) for i, row in zip(ids, x)], ", ".join(["id bigint"] + [f"{n} double" for n in names]))
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    want_label, want_core = brute(z, ids, eps, min_samples)
    out = clustering.dbscan(df, names, "id", eps, min_samples).select("id", "cluster", "is_core").collect()
    got = sorted((r.id, r.cluster, r.is_core) for r in out)
    assert got == sorted(zip(ids.tolist(), want_label.tolist(), want_core.tolist()))
