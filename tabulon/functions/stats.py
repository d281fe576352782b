"""One-pass column statistics shared by cleaning, charts and analysis.

Every helper runs a fixed, small number of Spark jobs for *all* requested columns together
and returns bounded results (a few numbers per column) to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.columns import col, field_type, is_float_type, present
from tabulon.functions.ranking import with_running_total
from tabulon.session import checkpoint_root

# Rank accuracy of the approximate sketch that brackets an exact quantile.
BRACKET_ACCURACY = 100_000


@dataclass(frozen=True)
class Moments:
    n: int
    mean: float | None
    std_pop: float | None
    min: float | None
    max: float | None


def moments(df: DataFrame, names: list[str]) -> dict[str, Moments]:
    """Count, mean, population deviation, min and max of the non-missing values, one job."""
    aggs = []
    for i, n in enumerate(names):
        v = F.when(present(df, n), col(n).cast("double"))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_pop(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs).first()
    return {
        n: Moments(row[f"n{i}"], row[f"m{i}"], row[f"s{i}"], row[f"lo{i}"], row[f"hi{i}"])
        for i, n in enumerate(names)
    }


def _ranks(n: int, p: float) -> tuple[int, int, float]:
    """1-based ranks of the two order statistics around position (n-1)p and the fraction."""
    pos = (n - 1) * p
    lo = math.floor(pos)
    frac = pos - lo
    hi = min(lo + 1, n - 1) if frac > 0 else lo
    return lo + 1, hi + 1, frac


def _interpolate(a: float, b: float, frac: float) -> float:
    # numpy's linear rule; written so that equal neighbours give exactly that value
    return a if frac == 0 or a == b else a + (b - a) * frac


def quantiles(df: DataFrame, names: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Exact linear-interpolated quantiles of the non-missing values of each column.

    One job counts the values and sketches their distribution. The sketch gives two values that enclose
    each quantile; the next job counts the rows below and inside, and only the values inside are ranked.
    Were the sketch off, the counts show it and a wider enclosure is taken, at last the whole range.
    """
    if not names:
        return {}
    vals = {n: F.when(present(df, n), col(n).cast("double")) for n in names}
    # rank shares around each quantile, from the sketch's own error up to everything
    widths = [2.0 * 10**i / BRACKET_ACCURACY for i in range(5)] + [1.0]
    shares = [min(1.0, max(0.0, p + sign * w)) for p in probs for w in widths for sign in (-1, 1)]
    sketch = df.agg(
        *[F.count(vals[n]).alias(f"n{i}") for i, n in enumerate(names)],
        *[F.percentile_approx(vals[n], F.array(*[F.lit(s) for s in shares]), BRACKET_ACCURACY).alias(f"b{i}") for i, n in enumerate(names)],
    ).first()
    out: dict[str, list[float | None]] = {n: [None] * len(probs) for n in names}
    wanted = []  # (column, index of the quantile, its ranks and fraction, index of the enclosure)
    for i, n in enumerate(names):
        if sketch[f"n{i}"]:
            # wide enough for the error of the sketch and one rank more
            first = next((w for w, width in enumerate(widths) if width >= 1.0 / BRACKET_ACCURACY + 1.0 / sketch[f"n{i}"]), len(widths) - 1)
            wanted += [(i, j, _ranks(sketch[f"n{i}"], p), first) for j, p in enumerate(probs)]
    while wanted:
        ends = [sketch[f"b{i}"][2 * (j * len(widths) + w) :][:2] for i, j, _, w in wanted]
        missed = []
        for (i, j, ranks, w), found in zip(wanted, _values_at(df, [vals[names[i]] for i, *_ in wanted], ends, [r[:2] for _, _, r, _ in wanted])):
            if found is None:
                missed.append((i, j, ranks, w + 1))
            else:
                out[names[i]][j] = _interpolate(*found, ranks[2])
        wanted = missed
    return out


def _values_at(df: DataFrame, vals: list[Column], ends: list[list[float]], ranks: list[tuple[int, int]]) -> list[tuple[float, float] | None]:
    """For each entry, the values at two ranks, or None if they do not lie between its ``ends``."""
    below = df.agg(*[F.count_if(v < F.lit(lo)).alias(f"c{k}") for k, (v, (lo, _)) in enumerate(zip(vals, ends))]).first()
    inside = F.array(
        *[F.when(v.between(F.lit(lo), F.lit(hi)), F.struct(F.lit(k).alias("k"), v.alias("v"))) for k, (v, (lo, hi)) in enumerate(zip(vals, ends))]
    )
    counts = df.select(F.explode(F.array_compact(inside)).alias("e")).groupBy("e.k", "e.v").count()
    upto = F.sum("count").over(Window.partitionBy("k").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    targets = F.array(*[F.array(F.lit(r1 - below[k]), F.lit(r2 - below[k])) for k, (r1, r2) in enumerate(ranks)])
    ranked = counts.select("k", "v", upto.alias("upto"), targets[F.col("k")].alias("t"))
    picked = ranked.groupBy("k").agg(*[F.min(F.when(F.col("upto") >= F.col("t")[i], F.col("v"))).alias(f"v{i}") for i in (0, 1)]).collect()
    got = {r["k"]: (r["v0"], r["v1"]) for r in picked if r["v1"] is not None}
    return [got.get(k) if below[k] < r1 else None for k, (r1, _) in enumerate(ranks)]


def group_quantiles(df: DataFrame, group: str, names: list[str], probs: list[float]) -> DataFrame:
    """Exact linear-interpolated quantiles of each column within each group: ``group, column, quantiles``.

    The values of a group are first counted in some dozens of parts around their mean. The counts tell between which values a
    quantile lies, and only the values there are ranked: equal ones together, by a running total of
    their counts, so no task has to hold a group. A column without a value in a group has no row there.
    """
    checkpoint_root(df.sparkSession)
    values = [F.when(present(df, n), col(n).cast("double")) for n in names]
    spans = df.groupBy(group).agg(*[f(v).alias(f"_{name}{i}") for i, v in enumerate(values) for f, name in ((F.avg, "mean"), (F.stddev_pop, "spread"))])
    parts = []
    for i, v in enumerate(values):
        # a logarithmic scale on both sides, so that far outliers do not drive all others into one part; without a finite spread all values are in part 0
        away = F.coalesce(F.try_divide((v - F.col(f"_mean{i}")) * 1000, F.col(f"_spread{i}")), F.lit(0.0))
        parts.append(F.floor(F.signum(away) * F.log1p(F.abs(away)) * 4))
    rows = df.join(spans, group).select(group, *[v.alias(f"_v{i}") for i, v in enumerate(values)], *[part.alias(f"_part{i}") for i, part in enumerate(parts)])
    rows = rows.checkpoint(eager=True)
    entries = F.array(*[F.struct(F.lit(i).alias("at"), F.col(f"_part{i}").alias("part"), F.col(f"_v{i}").alias("value")) for i in range(len(names))])
    counts = rows.select(group, F.inline(entries)).where("value IS NOT NULL").groupBy(group, "at", "part").agg(
        F.count("*").alias("count"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    column = Window.partitionBy(group, "at")
    upto = F.sum("count").over(column.orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
    counts = counts.select(group, "at", "low", "high", "count", upto.alias("upto"), F.sum("count").over(column).alias("n"))
    placed = counts.select("*", (F.col("upto") - F.col("count")).alias("below"), F.posexplode(F.array(*map(F.lit, probs))).alias("k", "p")).withColumn("place", (F.col("n") - 1) * F.col("p"))
    # a quantile between two ranks may lie between two parts
    ends = placed.where((F.col("below") <= F.ceil("place")) & (F.floor("place") < F.col("upto"))).groupBy(group, "at", "k").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.min("below").alias("below"), F.max("place").alias("place")
    ).checkpoint(eager=True)

    wanted = [(i, k) for i in range(len(names)) for k in range(len(probs))]
    wide = ends.groupBy(group).agg(*[F.max(F.when((F.col("at") == i) & (F.col("k") == k), F.col(end))).alias(f"_{end}{i}_{k}") for i, k in wanted for end in ("low", "high")])
    near = [F.when(F.col(f"_v{i}").between(F.col(f"_low{i}_{k}"), F.col(f"_high{i}_{k}")), F.struct(F.lit(i).alias("at"), F.lit(k).alias("k"), F.col(f"_v{i}").alias("value"))) for i, k in wanted]
    inside = rows.join(wide, group).select(group, F.inline(F.array_compact(F.array(*near)))).checkpoint(eager=True)
    ranked = with_running_total(inside.groupBy(group, "at", "k", "value").count(), [group, "at", "k"], "value", "count", "before")
    ranked = ranked.join(ends, [group, "at", "k"]).withColumn("before", F.col("below") + F.col("before"))
    picked = []
    for k in range(len(probs)):
        for name, rank in ((f"lo{k}", F.floor("place")), (f"hi{k}", F.ceil("place"))):
            picked.append(F.max(F.when((F.col("k") == k) & (F.col("before") <= rank) & (rank < F.col("before") + F.col("count")), F.col("value"))).alias(name))
        picked.append(F.max(F.when(F.col("k") == k, F.col("place") - F.floor("place"))).alias(f"part{k}"))
    found = ranked.groupBy(group, "at").agg(*picked)
    between = [F.col(f"lo{k}") + (F.col(f"hi{k}") - F.col(f"lo{k}")) * F.col(f"part{k}") for k in range(len(probs))]
    return found.select(group, F.array(*map(F.lit, names))[F.col("at")].alias("column"), F.array(*between).alias("quantiles"))


def modes(df: DataFrame, names: list[str]) -> dict[str, object]:
    """Most frequent non-missing value of each column; ties go to the smallest value.

    Columns of one type share one job: values are exploded to (column, value), counted with
    a map-side combined ``groupBy`` (a hot value costs one row per task, not a skewed shuffle),
    and the winner per column is ``min_by(value, (-count, value))``.
    """
    by_type: dict[str, list[str]] = {}
    for n in names:
        by_type.setdefault(field_type(df, n).simpleString(), []).append(n)
    result: dict[str, object] = {n: None for n in names}
    for _, group in by_type.items():
        arr = F.array(
            *[F.when(present(df, n), F.struct(F.lit(i).alias("i"), col(n).alias("v"))) for i, n in enumerate(group)]
        )
        counts = (
            df.select(F.explode(F.filter(arr, lambda e: e.isNotNull())).alias("e"))
            .select("e.i", "e.v")
            .groupBy("i", "v")
            .count()
        )
        best = counts.groupBy("i").agg(F.min_by("v", F.struct(F.negative("count"), F.col("v"))).alias("mode"))
        for r in best.collect():
            result[group[r["i"]]] = r["mode"]
    return result


def typed_literal(value, dt: T.DataType):
    """A literal of the column's type (integral columns take the rounded value)."""
    if value is None:
        return F.lit(None).cast(dt)
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) and isinstance(value, float):
        return F.round(F.lit(float(value))).cast(dt)
    if is_float_type(dt):
        return F.lit(float(value)).cast(dt)
    return F.lit(value).cast(dt)
