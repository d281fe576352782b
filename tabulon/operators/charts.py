"""Chart-ready aggregates, one flat typed DataFrame per chart.

Aggregates (histogram, bar, pie, box) cost one or two jobs whatever the table size; row-level
charts (scatter, line, scatter matrix) stay DataFrames and are never collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.columns import col, field_type, is_float_type, present, require_columns, require_numeric
from tabulon.functions.ranking import with_global_position
from tabulon.functions.stats import quantiles

def auto_bin_count(n: int, lo: float, hi: float, q1: float, q3: float, integral: bool) -> int:
    """numpy's ``bins="auto"`` rule: min(max(FD, sqrt/2), Sturges) width, then k bins."""
    if hi == lo:
        return 1
    fd = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    sq = (hi - lo) / math.sqrt(n)
    st = (hi - lo) / (math.log2(n) + 1.0)
    w = min(max(fd, sq / 2.0), st)
    if integral:
        w = max(w, 1.0)
    return int(math.ceil((hi - lo) / w)) if w > 0 else 1


def histogram(df: DataFrame, x: str, bins: int | None = None) -> DataFrame:
    """Equal-width histogram of ``x`` with empty bins included.

    Columns ``bin int, lo double, hi double, value bigint``. Bin i covers [lo, hi); the last
    also holds the maximum. Missing values are dropped; no value or an infinite value raises
    ValueError. Job 1 gathers n, min, max, quartiles and the infinity count; job 2 counts
    rows per bin with a map-side combined aggregate, and the bins come from ``range(k)``.
    """
    require_numeric(df, [x])
    dt = field_type(df, x)
    v = F.when(present(df, x), col(x).cast("double"))
    row = df.agg(
        F.count(v).alias("n"),
        F.min(v).alias("lo"),
        F.max(v).alias("hi"),
        F.count_if(F.abs(v) == F.lit(float("inf"))).alias("inf"),
    ).first()
    n, lo, hi = row["n"], row["lo"], row["hi"]
    if n == 0:
        raise ValueError(f"column {x!r} has no values to bin")
    if row["inf"]:
        raise ValueError(f"column {x!r} holds infinite values")
    if bins is None:
        q1, q3 = quantiles(df, [x], [0.25, 0.75])[x]
        integral = not is_float_type(dt) and not isinstance(dt, T.DecimalType)
        k = auto_bin_count(n, lo, hi, q1, q3, integral)
    else:
        k = int(bins)
    if lo == hi:
        first, last = lo - 0.5, hi + 0.5
    else:
        first, last = lo, hi
    step = (last - first) / k

    def edge(i):
        return F.when(i >= F.lit(k), F.lit(last)).otherwise(F.lit(first) + i.cast("double") * F.lit(step))

    raw = F.floor((v - F.lit(first)) / F.lit(step)).cast("int")
    b0 = F.least(F.greatest(raw, F.lit(0)), F.lit(k - 1))
    # correct for rounding at the edges so that bin i is exactly [edge(i), edge(i+1))
    b1 = F.when(v < edge(b0), b0 - 1).otherwise(b0)
    b2 = F.when((v >= edge(b1 + 1)) & (b1 < F.lit(k - 1)), b1 + 1).otherwise(b1)
    counts = df.where(present(df, x)).select(b2.alias("bin")).groupBy("bin").count()
    spark = df.sparkSession
    bins_df = spark.range(k).select(F.col("id").cast("int").alias("bin"))
    return bins_df.join(counts, "bin", "left").select(
        F.col("bin"),
        edge(F.col("bin")).alias("lo"),
        edge(F.col("bin") + 1).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("value"),
    )


def bar_count(df: DataFrame, x: str) -> DataFrame:
    """Frequency of each non-null value of ``x``: ``label string, value bigint``."""
    require_columns(df, [x])
    return (
        df.where(present(df, x))
        .groupBy(col(x).cast("string").alias("label"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("value"))
    )


def bar_mean(df: DataFrame, x: str, y: str) -> DataFrame:
    """Mean of the non-missing ``y`` per non-null ``x``: ``label string, value double``."""
    require_columns(df, [x])
    require_numeric(df, [y])
    yv = F.when(present(df, y), col(y).cast("double"))
    return df.where(present(df, x)).groupBy(col(x).cast("string").alias("label")).agg(F.avg(yv).alias("value"))


def pie(df: DataFrame, x: str) -> DataFrame:
    """Frequency and percentage share of each non-null value: ``label, value, share``."""
    return with_share(bar_count(df, x))


def with_share(counts: DataFrame) -> DataFrame:
    """Add ``share`` = 100 * value / total; the window runs over the aggregated rows only."""
    return counts.select(
        "label", "value", (F.lit(100.0) * F.col("value") / F.sum("value").over(Window.partitionBy())).alias("share")
    )


def box_stats(df: DataFrame, columns: list[str]) -> tuple[dict[str, list], dict[str, tuple[float, float] | None]]:
    require_numeric(df, columns)
    qs = quantiles(df, columns, [0.25, 0.5, 0.75])
    fences = {}
    for c in columns:
        q1, _, q3 = qs[c]
        fences[c] = None if q1 is None else (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    return qs, fences


def box(df: DataFrame, columns: list[str]) -> DataFrame:
    """Box statistics per column: ``label, min, q1, median, q3, max, outlier_count``.

    Whiskers are the extreme values inside the 1.5 IQR fences; outliers lie strictly outside.
    One quantile job plus one conditional aggregate over all columns.
    """
    qs, fences = box_stats(df, columns)
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(present(df, c), col(c).cast("double"))
        if fences[c] is None:
            aggs += [F.lit(None).cast("double").alias(f"mn{i}"), F.lit(None).cast("double").alias(f"mx{i}"), F.lit(0).alias(f"o{i}")]
            continue
        lo, hi = fences[c]
        inside = v.between(F.lit(lo), F.lit(hi))
        aggs += [
            F.min(F.when(inside, v)).alias(f"mn{i}"),
            F.max(F.when(inside, v)).alias(f"mx{i}"),
            F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"o{i}"),
        ]
    wide = df.agg(*aggs)
    entries = []
    for i, c in enumerate(columns):
        q1, med, q3 = qs[c]
        entries.append(
            F.struct(
                F.lit(c).alias("label"),
                F.col(f"mn{i}").cast("double").alias("min"),
                F.lit(q1).cast("double").alias("q1"),
                F.lit(med).cast("double").alias("median"),
                F.lit(q3).cast("double").alias("q3"),
                F.col(f"mx{i}").cast("double").alias("max"),
                F.col(f"o{i}").cast("bigint").alias("outlier_count"),
            )
        )
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def box_outliers(df: DataFrame, columns: list[str]) -> DataFrame:
    """The values behind the box outlier counts: ``label, value``, one row per outlying value."""
    _, fences = box_stats(df, columns)
    entries = []
    for c in columns:
        if fences[c] is None:
            continue
        lo, hi = fences[c]
        v = col(c).cast("double")
        entries.append(F.when(present(df, c) & ((v < F.lit(lo)) | (v > F.lit(hi))), F.struct(F.lit(c).alias("label"), v.alias("value"))))
    if not entries:
        return df.sparkSession.createDataFrame([], "label string, value double")
    return df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).select("e.label", "e.value")


def scatter(df: DataFrame, x: str, y: str, color: str | None = None) -> DataFrame:
    """Point pairs with both values present: ``x double, y double[, color string]``."""
    require_numeric(df, [x, y])
    cond = present(df, x) & present(df, y)
    cols = [col(x).cast("double").alias("x"), col(y).cast("double").alias("y")]
    if color is not None and color in df.columns:
        cond = cond & present(df, color)
        cols.append(col(color).cast("string").alias("color"))
    return df.where(cond).select(*cols)


def line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Scatter pairs sorted by x then y, with a 1-based ``pos`` (distributed numbering)."""
    pts = scatter(df, x, y)
    return with_global_position(pts, [F.col("x"), F.col("y")], "pos").select("pos", "x", "y")


def scatter_matrix(df: DataFrame, columns: list[str], color: str | None = None) -> DataFrame:
    """All column pairs in one pass: ``x_col, y_col, x, y[, color]`` in long form.

    Each row is exploded into one struct per pair whose two values (and colour) are present,
    so the input is scanned once instead of once per panel.
    """
    require_numeric(df, columns, include_bool=True)
    use_color = color is not None and color in df.columns
    entries = []
    for i in range(len(columns)):
        for j in range(i + 1, len(columns)):
            a, b = columns[i], columns[j]
            cond = present(df, a) & present(df, b)
            fields = [F.lit(a).alias("x_col"), F.lit(b).alias("y_col"), col(a).cast("double").alias("x"), col(b).cast("double").alias("y")]
            if use_color:
                cond = cond & present(df, color)
                fields.append(col(color).cast("string").alias("color"))
            entries.append(F.when(cond, F.struct(*fields)))
    return df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).select("e.*")


def series_sizes(points: DataFrame, by: str = "color") -> DataFrame:
    """Points per colour series of a coloured scatter: ``color, n``."""
    return points.groupBy(F.col(by).alias("color")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
