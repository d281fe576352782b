"""Correlation, profiling and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import correlation, profiling
from tabulon.plans.common import HOUSING_FEATURES, read_table


def _corr_cell_sql(a: str, b: str) -> str:
    cond = f"{a} IS NOT NULL AND NOT isnan({a}) AND {b} IS NOT NULL AND NOT isnan({b})"
    sxx = f"regr_sxx({b}, {a}) FILTER (WHERE {cond})"
    syy = f"regr_syy({b}, {a}) FILTER (WHERE {cond})"
    sxy = f"regr_sxy({b}, {a}) FILTER (WHERE {cond})"
    n = f"regr_count({b}, {a}) FILTER (WHERE {cond})"
    one = "1.0" if a == b else f"{sxy} / sqrt({sxx} * {syy})"
    return f"CASE WHEN {n} >= 2 AND {sxx} > 0 AND {syy} > 0 THEN {one} END"


CORR_PAIRS_HOUSING_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, {_corr_cell_sql(a, b)} AS value, {i} AS xi, {j} AS yi FROM housing_blocks"
    for i, a in enumerate(HOUSING_FEATURES)
    for j, b in enumerate(HOUSING_FEATURES)
)
CORR_HEATMAP_HOUSING_SQL = f"SELECT x, y, value FROM ({CORR_PAIRS_HOUSING_SQL}) WHERE value IS NOT NULL"
CORR_WIDE_HOUSING_SQL = (
    "SELECT x AS column_name, "
    + ", ".join(f"max(CASE WHEN y = '{b}' THEN value END) AS {b}" for b in HOUSING_FEATURES)
    + f" FROM ({CORR_PAIRS_HOUSING_SQL}) GROUP BY x"
)
CORR_RANK_HOUSE_VALUE_SQL = f"""
SELECT x AS feature, value AS r, row_number() OVER (ORDER BY value DESC, x) AS rank
FROM ({CORR_PAIRS_HOUSING_SQL}) WHERE y = 'median_house_value' AND x <> y AND value IS NOT NULL
"""
COLLINEAR_PAIRS_HOUSING_SQL = f"""
SELECT x, y, value AS r, row_number() OVER (ORDER BY abs(value) DESC, xi, yi) AS rank
FROM ({CORR_PAIRS_HOUSING_SQL}) WHERE xi < yi AND abs(value) > 0.7
"""
COLUMN_LISTING_SHOPPERS_SQL = """
SELECT * FROM (VALUES (1, 'shopper_id', 'bigint', true), (2, 'age', 'double', true), (3, 'annual_income', 'double', true),
  (4, 'spending_score', 'bigint', true), (5, 'purchase_frequency', 'bigint', true), (6, 'avg_order_value', 'double', true),
  (7, 'membership_level', 'string', false), (8, 'area', 'string', false), (9, 'last_purchase_days', 'double', true))
  AS t(position, column_name, data_type, is_numeric)
"""
ROW_COL_COUNT_SQL = """
SELECT 'shoppers' AS table_name, count(*) AS n_rows, 9 AS n_cols FROM shoppers
UNION ALL SELECT 'student_scores', count(*), 10 FROM student_scores
UNION ALL SELECT 'housing_blocks', count(*), 11 FROM housing_blocks
"""
PREVIEW_SHOPPERS_SQL = """
SELECT row_number() OVER (ORDER BY shopper_id) AS pos, shopper_id,
  CASE WHEN isnan(age) OR isinf(age) THEN NULL ELSE age END AS age,
  CASE WHEN isnan(annual_income) OR isinf(annual_income) THEN NULL ELSE annual_income END AS annual_income,
  spending_score, purchase_frequency,
  CASE WHEN isnan(avg_order_value) OR isinf(avg_order_value) THEN NULL ELSE avg_order_value END AS avg_order_value,
  membership_level, area,
  CASE WHEN isnan(last_purchase_days) OR isinf(last_purchase_days) THEN NULL ELSE last_purchase_days END AS last_purchase_days
FROM shoppers ORDER BY shopper_id LIMIT 20
"""
CENSORED_HOUSE_VALUE_SQL = """
SELECT count(*) FILTER (WHERE median_house_value >= 500000) AS n_censored, count(*) AS n_rows FROM housing_blocks
"""
PROXIMITY_COUNTS_SQL = """
SELECT ocean_proximity AS value, count(*) AS n FROM housing_blocks WHERE ocean_proximity IS NOT NULL GROUP BY ocean_proximity
"""
DISTINCT_TEXT_SHOPPERS_SQL = """
SELECT 'membership_level' AS column_name, count(DISTINCT membership_level) AS n_distinct FROM shoppers
UNION ALL SELECT 'area', count(DISTINCT area) FROM shoppers
"""


def corr_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of housing columns (pairwise complete)."""
    return correlation.heatmap(read_table(spark, data_dir, "housing_blocks"), HOUSING_FEATURES)


def corr_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The housing correlation matrix as a square table."""
    return correlation.corr_wide(read_table(spark, data_dir, "housing_blocks"), HOUSING_FEATURES)


def corr_rank_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing features ranked by correlation with the median house value."""
    return correlation.corr_rank(read_table(spark, data_dir, "housing_blocks"), HOUSING_FEATURES, "median_house_value")


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing feature pairs with |r| > 0.7."""
    return correlation.collinear_pairs(read_table(spark, data_dir, "housing_blocks"), HOUSING_FEATURES, 0.7)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles of the housing columns within a 0.1 % rank error."""
    return profiling.approx_quartiles(read_table(spark, data_dir, "housing_blocks"), HOUSING_FEATURES)


def column_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and numeric flags of the customer table."""
    return profiling.column_listing(read_table(spark, data_dir, "shoppers"))


def row_col_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each analysed table."""
    frames = []
    for name in ["shoppers", "student_scores", "housing_blocks"]:
        df = read_table(spark, data_dir, name)
        frames.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 customers by id, with displayable values."""
    return profiling.preview(read_table(spark, data_dir, "shoppers"), ["shopper_id"], 20)


def hash_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 3000-row sample of the housing table (seed 42)."""
    return profiling.hash_sample(read_table(spark, data_dir, "housing_blocks"), 3000, 42)


def censored_value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing blocks at the house-value cap."""
    return profiling.censored_count(read_table(spark, data_dir, "housing_blocks"), "median_house_value", 500000)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks per ocean-proximity category."""
    return profiling.category_counts(read_table(spark, data_dir, "housing_blocks"), "ocean_proximity")


def distinct_category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each text column of the customer table."""
    return profiling.distinct_counts(read_table(spark, data_dir, "shoppers"))


def approx_distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct values in high-cardinality log columns (1 % rsd)."""
    targets = [("file_lines", "session_id"), ("file_lines", "line"), ("operation_log", "file_name"), ("analysis_runs", "session_id")]
    frames = []
    by_table: dict[str, list[str]] = {}
    for t, c in targets:
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        df = read_table(spark, data_dir, t)
        wide = df.agg(*[F.approx_count_distinct(c, 0.01).cast("double").alias(c) for c in cols])
        entries = F.array(*[F.struct(F.lit(f"{t}.{c}").alias("column_name"), F.col(c).alias("estimate")) for c in cols])
        frames.append(wide.select(F.explode(entries).alias("e")).select("e.*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
