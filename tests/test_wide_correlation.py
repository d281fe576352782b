"""Correlations and components of wide tables with gaps against pandas and numpy."""

import numpy as np
import pandas as pd

from tabulon.operators import correlation, pca


def _table(columns: int, rows: int) -> pd.DataFrame:
    draw = np.random.default_rng(3)
    x = draw.normal(size=(rows, 5)) @ draw.normal(size=(5, columns)) + draw.normal(size=(rows, columns))
    return pd.DataFrame(x * 10.0 ** draw.integers(-3, 6, columns) + 1e4, columns=[f"c.{i}" for i in range(columns)])


def test_two_hundred_columns_with_gaps(spark):
    table = _table(200, 300)
    table = table.mask(np.random.default_rng(4).random(table.shape) < 0.1)
    found = correlation.pair_stats(spark.createDataFrame(table).repartition(3), list(table)).toPandas()
    want = table.corr().to_numpy()
    assert len(found) == 200 * 201 // 2
    assert np.allclose(found["r"], want[found["i"], found["j"]], atol=1e-9)


def test_pairs_that_hardly_vary(spark):
    # "big" has one huge value where "b" is missing; "flat" is constant wherever "b" is present
    rows = [(float(i), 0.1, 1.0 + i % 3, 7.3) for i in range(20)] + [(None, 5.0, 1e12, 7.3), (None, float("nan"), 2.0, 7.3)]
    df = spark.createDataFrame(rows, "b double, flat double, big double, same double")
    found = {(r.i, r.j): r.r for r in correlation.pair_stats(df, df.columns).collect()}
    assert abs(found[0, 2] - np.corrcoef(np.arange(20), np.arange(20) % 3)[0, 1]) < 1e-9
    assert found[0, 1] is None and found[3, 3] is None and found[0, 3] is None and found[1, 1] == 1.0
    assert correlation.pair_stats(df.limit(0), df.columns).count() == 0


def test_components_of_a_wide_table(spark):
    table = _table(120, 400)
    found = pca.fit_pca(spark.createDataFrame(table), list(table), 3)
    assert np.allclose(found.eigenvalues, np.sort(np.linalg.eigvalsh(np.corrcoef(table.to_numpy().T)))[::-1], atol=1e-8)
