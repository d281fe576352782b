"""Pearson correlation of column pairs with pairwise-complete observations.

The moments of all pairs come from :mod:`tabulon.operators.comoments`, whatever the number of columns. A pair
with fewer than two rows or a zero variance is undefined (NULL), never a division error. ``F.corr`` is not
used because it raises on constant columns under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import require_numeric
from tabulon.operators.comoments import pair_moments


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _names_sql(columns: list[str]) -> str:
    return "array(" + ", ".join("'" + c.replace("\\", "\\\\").replace("'", "\\'") + "'" for c in columns) + ")"


def pair_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Correlation of every unordered pair (i <= j) over its pair-complete rows: ``i, j, r``.

    r is NULL with fewer than 2 rows, a zero variance or an infinite value; the diagonal is 1.
    """
    finite = ~F.isnan("vx") & ~F.isnan("vy") & ~F.isnan("c")
    defined = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0) & finite
    r = F.when(defined & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("c") / F.sqrt("vx") / F.sqrt("vy")))
    )
    return pair_moments(df, columns).select("i", "j", r.alias("r"))


def _ordered(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every ordered pair with names: ``x, y, xi, yi, value`` (NULL where undefined)."""
    st = pair_stats(df, columns)
    both_ways = st.select(F.col("i").alias("xi"), F.col("j").alias("yi"), F.col("r").alias("value")).unionByName(
        st.where(F.col("i") != F.col("j")).select(F.col("j").alias("xi"), F.col("i").alias("yi"), F.col("r").alias("value"))
    )
    names = F.expr(_names_sql(columns))
    return both_ways.select(
        F.element_at(names, F.col("xi") + 1).alias("x"), F.element_at(names, F.col("yi") + 1).alias("y"), "xi", "yi", "value"
    )


def corr_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every ordered pair (x, y), diagonal included, with a defined correlation: ``x, y, xi, yi, value``."""
    require_numeric(df, columns, include_bool=True)
    return _ordered(df, columns).where(F.col("value").isNotNull())


def heatmap(df: DataFrame, columns: list[str]) -> DataFrame:
    return corr_long(df, columns).select("x", "y", "value")


def corr_wide(df: DataFrame, columns: list[str]) -> DataFrame:
    """Square matrix: one row per column, one double column per column (NULL if undefined)."""
    require_numeric(df, columns, include_bool=True)
    cells = _ordered(df, columns)
    wide = cells.groupBy("x", "xi").pivot("y", columns).agg(F.first("value"))
    return wide.orderBy("xi").select(F.col("x").alias("column_name"), *[F.col(_quoted(c)).cast("double").alias(c) for c in columns])


def corr_rank(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """Features ranked by correlation with ``target``: ``feature, r, rank`` (r desc, name)."""
    from pyspark.sql import Window

    pairs = corr_long(df, columns).where((F.col("y") == target) & (F.col("x") != target))
    w = Window.orderBy(F.col("value").desc(), F.col("x"))
    return pairs.select(F.col("x").alias("feature"), F.col("value").alias("r"), F.row_number().over(w).cast("int").alias("rank"))


def collinear_pairs(df: DataFrame, columns: list[str], threshold: float = 0.7) -> DataFrame:
    """Unordered pairs with |r| > threshold, x before y in column order: ``x, y, r, rank``."""
    from pyspark.sql import Window

    pairs = corr_long(df, columns).where((F.col("xi") < F.col("yi")) & (F.abs(F.col("value")) > threshold))
    w = Window.orderBy(F.abs(F.col("value")).desc(), F.col("xi"), F.col("yi"))
    return pairs.select(
        "x", "y", F.col("value").alias("r"), F.row_number().over(w).cast("int").alias("rank")
    )
