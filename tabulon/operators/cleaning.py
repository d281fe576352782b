"""Cleaning: imputation, outlier removal, de-duplication and their reports.

Statistics for all columns come from one aggregate job; the cleaning itself is a lazy
projection or filter with the statistics as literals, so the cleaned frame is a single
scan-project-filter stage that keeps whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import (
    col,
    missing,
    numeric_columns,
    present,
    require_columns,
    require_numeric,
)
from tabulon.functions.stats import group_quantiles, modes, moments, quantiles, typed_literal

FILL_STRATEGIES = ("mean", "median", "mode", "drop")
OUTLIER_METHODS = ("iqr", "zscore")


def _fill_with(df: DataFrame, values: dict[str, object]) -> DataFrame:
    out = []
    for f in df.schema.fields:
        if f.name in values and values[f.name] is not None:
            out.append(
                F.when(missing(df, f.name), typed_literal(values[f.name], f.dataType)).otherwise(col(f.name)).alias(f.name)
            )
        else:
            out.append(col(f.name))
    return df.select(*out)


def fill_missing(df: DataFrame, strategy: str, columns: list[str] | None = None) -> DataFrame:
    """Replace missing values (NULL, or NaN in float columns).

    ``mean`` and ``median`` fill numeric columns only (bool excluded); ``mode`` fills every
    column, text included, with its most frequent value (ties: smallest); ``drop`` removes
    rows with any missing value. A column without any value stays missing. Columns and
    types are unchanged.
    """
    if strategy not in FILL_STRATEGIES:
        raise ValueError(f"unknown fill strategy: {strategy!r}; expected one of {FILL_STRATEGIES}")
    if strategy == "drop":
        return drop_missing(df, columns)
    if strategy == "mode":
        names = columns if columns is not None else list(df.columns)
        require_columns(df, names)
        return _fill_with(df, modes(df, names))
    names = columns if columns is not None else numeric_columns(df)
    require_numeric(df, names)
    if strategy == "mean":
        stats = moments(df, names)
        return _fill_with(df, {n: stats[n].mean for n in names})
    qs = quantiles(df, names, [0.5])
    return _fill_with(df, {n: qs[n][0] for n in names})


def drop_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows with no missing value in ``columns`` (default: every column)."""
    names = columns if columns is not None else list(df.columns)
    require_columns(df, names)
    cond = F.lit(True)
    for n in names:
        cond = cond & present(df, n)
    return df.where(cond)


def _checked(df: DataFrame, columns: list[str] | None) -> list[str]:
    """Empty or None means every numeric column; unknown names are skipped."""
    if not columns:
        return numeric_columns(df)
    known = [c for c in columns if c in df.columns]
    require_numeric(df, known)
    return known


def iqr_fences(df: DataFrame, columns: list[str] | None = None, k: float = 1.5) -> dict[str, tuple[float, float] | None]:
    names = _checked(df, columns)
    qs = quantiles(df, names, [0.25, 0.75])
    fences: dict[str, tuple[float, float] | None] = {}
    for n in names:
        q1, q3 = qs[n]
        fences[n] = None if q1 is None else (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return fences


def outlier_condition(df: DataFrame, method: str, columns: list[str] | None = None, threshold: float | None = None):
    """The keep-predicate of an outlier method, with its statistics as literals (one job)."""
    if method not in OUTLIER_METHODS:
        raise ValueError(f"unknown outlier method: {method!r}; expected one of {OUTLIER_METHODS}")
    names = _checked(df, columns)
    cond = F.lit(True)
    if method == "iqr":
        k = 1.5 if threshold is None else threshold
        for n, fence in iqr_fences(df, names, k).items():
            v = col(n).cast("double")
            if fence is None:
                cond = cond & F.lit(False)
            else:
                cond = cond & present(df, n) & (v >= F.lit(fence[0])) & (v <= F.lit(fence[1]))
    else:
        z = 3.0 if threshold is None else threshold
        for n, m in moments(df, names).items():
            v = col(n).cast("double")
            if m.std_pop is None or m.std_pop == 0:
                cond = cond & F.lit(False)
            else:
                cond = cond & present(df, n) & (F.abs(v - F.lit(m.mean)) / F.lit(m.std_pop) < F.lit(z))
    return cond


def remove_outliers(df: DataFrame, method: str, columns: list[str] | None = None, threshold: float | None = None) -> DataFrame:
    """Remove rows that are outliers in any checked column.

    ``iqr``: keep ``Q1 - 1.5 IQR <= v <= Q3 + 1.5 IQR`` (inclusive, linear quartiles).
    ``zscore``: keep ``|v - mean| / std_pop < 3`` (strict); a zero deviation keeps nothing.
    All thresholds come from the unfiltered input and the masks are ANDed; rows missing a
    checked value are removed.
    """
    return df.where(outlier_condition(df, method, columns, threshold))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct full row (NULL = NULL, NaN = NaN, text compared exactly).

    Spark plans this as a hash aggregate on all columns with a map-side partial step, so a
    row repeated a billion times is reduced inside each task before the shuffle.
    """
    return df.dropDuplicates()


def missing_report(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, missing, n_rows (one aggregate job)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(missing(df, f.name)).alias(f"m{i}") for i, f in enumerate(df.schema.fields)
    ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing"))
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e"), "n_rows").select(
        F.col("e.position").cast("int").alias("position"),
        F.col("e.column_name").alias("column_name"),
        F.col("e.missing").cast("bigint").alias("missing"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def outlier_report(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows kept and removed by each outlier method; both predicates are counted in one job."""
    names = _checked(df, columns)
    keep = {m: outlier_condition(df, m, names) for m in OUTLIER_METHODS}
    counts = df.agg(
        F.count(F.lit(1)).alias("before"),
        *[F.count_if(keep[m]).alias(f"after_{m}") for m in OUTLIER_METHODS],
    )
    rows = F.array(*[F.struct(F.lit(m).alias("method"), F.col(f"after_{m}").alias("after")) for m in OUTLIER_METHODS])
    return counts.select("before", F.explode(rows).alias("e")).select(
        F.col("e.method").alias("method"),
        F.col("before").cast("bigint").alias("rows_before"),
        F.col("e.after").cast("bigint").alias("rows_after"),
        (F.col("before") - F.col("e.after")).cast("bigint").alias("removed"),
        F.round(F.try_divide(100.0 * (F.col("before") - F.col("e.after")), F.col("before")), 2).alias("removed_pct"),
    )


@dataclass
class CleanSpec:
    """Which cleaning steps to run; they always run in the order fill, outliers, de-dup."""

    fill: str | None = "mean"
    outliers: str | None = "iqr"
    outlier_columns: list[str] | None = None
    dedup: bool = True


@dataclass
class CleanReport:
    steps: list[str] = field(default_factory=list)
    rows: dict[str, int] = field(default_factory=dict)


def clean(df: DataFrame, spec: CleanSpec) -> tuple[DataFrame, CleanReport]:
    """The cleaning job: fill, then outliers (bounds computed after filling), then de-dup.

    Returns the lazy cleaned frame and a report whose row counts cost one aggregate job
    (input rows and rows passing the outlier filter); the de-duplicated count is best
    taken from the written result.
    """
    report = CleanReport()
    out = df
    keep = None
    if spec.fill:
        out = fill_missing(out, spec.fill)
        report.steps.append(f"fill_{spec.fill}")
    if spec.outliers:
        keep = outlier_condition(out, spec.outliers, spec.outlier_columns)
        report.steps.append(f"outliers_{spec.outliers}")
    if spec.fill == "drop":
        complete = F.lit(True)
        for n in df.columns:
            complete = complete & present(df, n)
        row = df.agg(F.count(F.lit(1)).alias("input"), F.count_if(complete).alias("filled")).first()
        report.rows["input"] = row["input"]
        report.rows["fill_drop"] = row["filled"]
        if keep is not None:
            report.rows[f"outliers_{spec.outliers}"] = out.agg(F.count_if(keep)).first()[0]
    else:
        aggs = [F.count(F.lit(1)).alias("input")]
        if keep is not None:
            aggs.append(F.count_if(keep).alias("outliers"))
        row = out.agg(*aggs).first()
        report.rows["input"] = row["input"]
        if spec.fill:
            report.rows[f"fill_{spec.fill}"] = row["input"]
        if keep is not None:
            report.rows[f"outliers_{spec.outliers}"] = row["outliers"]
    if keep is not None:
        out = out.where(keep)
    if spec.dedup:
        out = drop_duplicates(out)
        report.steps.append("drop_duplicates")
    return out, report


def clean_each(df: DataFrame, group: str, numbers: list[str]) -> DataFrame:
    """The cleaning job on every group of rows by itself: mean fill, outliers, repeated rows.

    ``numbers`` are the numeric columns, returned as double. Gaps take the mean of the group; then rows
    outside ``Q1 - 1.5 IQR .. Q3 + 1.5 IQR`` of the filled group in any of them go (bounds within 1e-9
    count as inside); of equal rows one stays. A group without any value in one of them ends empty.
    """
    means = df.groupBy(group).agg(*[F.avg(F.when(present(df, n), col(n).cast("double"))).alias(f"_m{i}") for i, n in enumerate(numbers)])
    rest = [c for c in df.columns if c not in numbers]
    known = df.select(*rest, *[F.when(present(df, n), col(n).cast("double")).alias(n) for n in numbers])
    filled = known.join(means, group).select(
        *[F.coalesce(col(c), F.col(f"_m{numbers.index(c)}")).alias(c) if c in numbers else col(c) for c in df.columns]
    ).checkpoint(eager=True)
    quartiles = group_quantiles(filled, group, numbers, [0.25, 0.75])
    reach = (F.col("quantiles")[1] - F.col("quantiles")[0]) * 1.5 + 1e-9
    fences = F.struct((F.col("quantiles")[0] - reach).alias("low"), (F.col("quantiles")[1] + reach).alias("high"))
    bounds = quartiles.groupBy(group).agg(*[F.max(F.when(F.col("column") == n, fences)).alias(f"_b{i}") for i, n in enumerate(numbers)])
    inside = F.lit(True)
    for i, n in enumerate(numbers):
        inside = inside & col(n).between(F.col(f"_b{i}.low"), F.col(f"_b{i}.high"))
    return filled.join(bounds, group).where(inside).select(*df.columns).dropDuplicates()
