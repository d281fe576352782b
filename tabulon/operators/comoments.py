"""Counts, variances and covariances of all column pairs, each over the rows that hold both values.

A task turns its rows into matrices, with gaps as zeros beside a mask of present values, and adds up their
products; one row for each pair then leaves the task. The work for a pair is a multiplication a row, so
hundreds of columns are no problem. Values are first centred and scaled by their column's overall mean and
deviation, which keeps the sums exact enough to subtract. Where a pair's rows differ so little that
this fails, its moments are taken again by Spark's own aggregates.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import clean_value
from tabulon.session import checkpoint_root

#: A variance below this share of the mean square has lost too many digits.
LOST = 1e-9
#: Pairs whose moments one aggregate takes again.
AGAIN = 500

_SUMS = ("n", "sx", "sy", "sxx", "syy", "sxy")


def _sums(shift: np.ndarray, scale: np.ndarray):
    d = len(shift)

    def run(batches):
        n, s, ss, xy = (np.zeros((d, d)) for _ in range(4))
        for batch in batches:
            x = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns]).reshape(d, -1)
            there = ~np.isnan(x)
            x = np.where(there, (x - shift[:, None]) / scale[:, None], 0)
            mask = there.T.astype(float)
            n += there @ mask
            s += x @ mask
            ss += (x * x) @ mask
            xy += x @ x.T
        for i in range(d if n.any() else 0):
            j = np.arange(i, d)
            yield pa.RecordBatch.from_pydict({
                "i": np.full(d - i, i, np.int32), "j": j.astype(np.int32), "n": n[i, j], "sx": s[i, j], "sy": s[j, i], "sxx": ss[i, j], "syy": ss[j, i], "sxy": xy[i, j],
            })

    return run


def _again(values: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """The moments of a few pairs from aggregates that subtract means before they multiply."""
    both = [f"named_struct('i', {i}, 'j', {j}, 'x', IF(x{j} IS NULL, NULL, x{i}), 'y', IF(x{i} IS NULL, NULL, x{j}))" for i, j in pairs]
    long = values.select(F.explode(F.expr(f"array({', '.join(both)})")).alias("e")).select("e.*")
    return long.groupBy("i", "j").agg(F.count("x").cast("double").alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"), F.covar_pop("x", "y").alias("c"))


def pair_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """``i, j, n, vx, vy, c`` for each pair ``i <= j`` of places in ``columns`` with a row that holds both values.

    ``n`` counts these rows; ``vx``, ``vy`` and ``c`` are their population variances and covariance. NULL and NaN
    are gaps. The moments of a pair with an infinite value are NaN. A table without rows gives none.
    """
    names = [f"x{i}" for i in range(len(columns))]
    values = df.select(*[clean_value(df, c).cast("double").alias(x) for c, x in zip(columns, names)])
    facts = values.agg(*[f(x) for x in names for f in (F.min, F.max, F.avg, F.stddev_pop)]).first()
    low, high, mean, deviation = np.array(facts, float).reshape(-1, 4).T
    shift = np.where(low == high, low, mean)  # a constant column becomes exactly zero
    shift, scale = np.where(np.isfinite(shift), shift, 0), np.where(np.isfinite(deviation) & (deviation > 0), deviation, 1)

    sums = values.mapInArrow(_sums(shift, scale), "i int, j int, " + ", ".join(f"{s} double" for s in _SUMS))
    sums = sums.groupBy("i", "j").agg(*[F.sum(s).alias(s) for s in _SUMS]).where("n > 0")
    unit = F.array(*[F.lit(float(s)) for s in scale])
    ux, uy = F.get(unit, "i"), F.get(unit, "j")
    left = [F.greatest(F.col(ss) / F.col("n") - (F.col(s) / F.col("n")) ** 2, F.lit(0.0)) for s, ss in (("sx", "sxx"), ("sy", "syy"))]
    lost = [(v <= LOST * F.col(ss) / F.col("n")) & (F.col(ss) > 0) for v, ss in zip(left, ("sxx", "syy"))]
    checkpoint_root(df.sparkSession)
    found = sums.select(
        "i", "j", "n", (left[0] * ux * ux).alias("vx"), (left[1] * uy * uy).alias("vy"),
        ((F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")) / F.col("n") * ux * uy).alias("c"), (lost[0] | lost[1]).alias("lost"),
    ).checkpoint(eager=True)
    again = sorted((r["i"], r["j"]) for r in found.where("lost").select("i", "j").collect())  # bounded by the number of column pairs
    parts = [_again(values, again[at : at + AGAIN]) for at in range(0, len(again), AGAIN)]
    return reduce(DataFrame.unionByName, parts, found.where("NOT lost").drop("lost"))
