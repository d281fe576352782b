"""Dataset profiling: schema listing, counts, preview, distinct counts, sampling, quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.columns import col, displayable, is_numeric_type, present, require_columns
from tabulon.functions.stats import BRACKET_ACCURACY


def column_listing(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, is_numeric`` from the schema (no job)."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), is_numeric_type(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string, is_numeric boolean")


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """First ``n`` rows in a stated order with ``pos``; NaN and +/-Inf become NULL.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each task keeps its own top n
    and only n rows per task reach the final merge.
    """
    require_columns(df, order_by)
    top = df.orderBy(*[col(c) for c in order_by]).limit(n)
    from pyspark.sql import Window

    w = Window.orderBy(*[col(c) for c in order_by])
    return top.select(
        F.row_number().over(w).cast("int").alias("pos"), *[displayable(df, f.name).alias(f.name) for f in df.schema.fields]
    )


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values of each text column: ``column_name, n_distinct``.

    Each column's distinct values are pre-aggregated per task by an exploded (column, value)
    ``groupBy`` before one shuffle; no value set is held in a single buffer.
    """
    names = columns if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    require_columns(df, names)
    arr = F.array(*[F.when(present(df, n), F.struct(F.lit(n).alias("c"), col(n).cast("string").alias("v"))) for n in names])
    pairs = df.select(F.explode(F.filter(arr, lambda e: e.isNotNull())).alias("e")).select("e.c", "e.v").distinct()
    counts = pairs.groupBy("c").agg(F.count(F.lit(1)).alias("n"))
    names_df = df.sparkSession.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, column_name string")
    return (
        names_df.join(counts, names_df.column_name == counts.c, "left")
        .select("column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_distinct"))
    )


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values of a column (one job)."""
    return df.agg(F.approx_count_distinct(col(column), rsd).cast("double").alias("estimate"))


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = BRACKET_ACCURACY) -> DataFrame:
    """Sketch quartiles of each column: ``column_name, q1, median, q3``.

    ``percentile_approx`` with accuracy A has rank error at most n/A, so A = 100,000 meets a
    0.1 % rank bound with a sketch of bounded size per task.
    """
    aggs = [
        F.percentile_approx(F.when(present(df, c), col(c).cast("double")), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias(f"q{i}")
        for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"q{i}")[0].alias("q1"),
            F.col(f"q{i}")[1].alias("median"),
            F.col(f"q{i}")[2].alias("q3"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def hash_sample(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``min(n, rows)`` unchanged input rows.

    Every row gets the key ``xxhash64(seed, all columns)`` and the n rows with the smallest
    (key, row) are kept. Identical rows share a key and are interchangeable, so the chosen
    multiset depends only on the rows and the seed, not on files, partitions or order; every
    row has a positive chance. ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: one
    scan, each task keeps its n best rows, no shuffle of the table and no grouping, so a row
    repeated across a large share of the table costs nothing extra.
    """
    if n <= 0:
        return df.limit(0)
    cols = [col(c) for c in df.columns]
    keyed = df.withColumn("_k", F.xxhash64(F.lit(seed), *cols))
    return keyed.orderBy(F.col("_k"), *cols).limit(n).drop("_k")


def censored_count(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Rows at or above a cap and all rows: ``n_censored, n_rows`` (one job)."""
    return df.agg(
        F.count_if(col(column) >= F.lit(threshold)).cast("bigint").alias("n_censored"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def category_counts(df: DataFrame, column: str) -> DataFrame:
    return df.where(col(column).isNotNull()).groupBy(col(column).alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
