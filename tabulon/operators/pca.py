"""Principal component analysis of standardised features.

Tasks add up the covariances of all feature pairs as matrices; the d x d eigenproblem is solved on the driver and projection is a literal linear combination, a
projection inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import col
from tabulon.operators.clustering import Scaling, complete_rows, fit_scaling
from tabulon.operators.comoments import pair_moments


@dataclass
class PCAResult:
    components: np.ndarray  # rows = components, unit length, largest |loading| positive
    eigenvalues: np.ndarray  # descending, all d
    explained_variance_ratio: list[float]
    scaling: Scaling
    rows: DataFrame  # complete rows used


def fit_pca(df: DataFrame, features: list[str], n_components: int = 2) -> PCAResult:
    pts = complete_rows(df, features)
    sc = fit_scaling(pts, features)
    d = len(features)
    moments = pair_moments(pts, features).collect()  # d (d + 1) / 2 rows
    n = int(max((r["n"] for r in moments), default=0))
    n_comp = min(n_components, d, n)
    if n_comp < 2:
        raise ValueError("PCA needs at least 2 components (features and rows)")
    cov = np.zeros((d, d))
    for r in moments:
        i, j = r["i"], r["j"]
        si, sj = sc.stds[i], sc.stds[j]
        cov[i, j] = cov[j, i] = r["c"] / (si * sj) if si and sj else 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order].T
    for r in range(d):
        if vecs[r][np.argmax(np.abs(vecs[r]))] < 0:
            vecs[r] = -vecs[r]
    total = float(vals.sum())
    ratios = [round(float(v) / total, 4) if total > 0 else 0.0 for v in vals[:n_comp]]
    return PCAResult(vecs[:n_comp], vals, ratios, sc, pts)


def project(res: PCAResult, keep: list[str], prefix: str = "pc") -> DataFrame:
    """Scores of every complete row on the kept components: ``keep..., pc1, pc2, ...``."""
    zs = [res.scaling.z(i, col(f)) for i, f in enumerate(res.scaling.features)]
    scores = []
    for r, comp in enumerate(res.components):
        expr = sum((z * F.lit(float(w)) for z, w in zip(zs, comp)), F.lit(0.0))
        scores.append(expr.alias(f"{prefix}{r + 1}"))
    return res.rows.select(*[col(c) for c in keep], *scores)


def explained_variance(res: PCAResult) -> DataFrame:
    spark = res.rows.sparkSession
    return spark.createDataFrame(
        [(i + 1, v) for i, v in enumerate(res.explained_variance_ratio)], "component int, explained_variance_ratio double"
    )
