"""Chart jobs over the ingested customer, grade and housing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.operators import charts
from tabulon.plans.common import SUBJECTS, read_table

HISTOGRAM_MEDIAN_INCOME_SQL = """
WITH v AS (SELECT median_income AS x FROM housing_blocks WHERE median_income IS NOT NULL AND NOT isnan(median_income)),
s AS (SELECT count(*) AS n, min(x) AS a, max(x) AS b, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
w AS (SELECT *, least(greatest(2 * (q3 - q1) * pow(n, -1.0 / 3), (b - a) / sqrt(n) / 2), (b - a) / (log2(n) + 1)) AS w FROM s),
k AS (
  SELECT CASE WHEN a = b THEN 1 WHEN w > 0 THEN CAST(ceil((b - a) / w) AS BIGINT) ELSE 1 END AS k,
         CASE WHEN a = b THEN a - 0.5 ELSE a END AS e0,
         CASE WHEN a = b THEN b + 0.5 ELSE b END AS ek
  FROM w),
bins AS (
  SELECT CAST(bin AS INTEGER) AS bin, e0 + bin * ((ek - e0) / k) AS lo,
         CASE WHEN bin + 1 >= k THEN ek ELSE e0 + (bin + 1) * ((ek - e0) / k) END AS hi, k
  FROM (SELECT unnest(range(k)) AS bin, k, e0, ek FROM k))
SELECT bin, lo, hi,
       (SELECT count(*) FROM v WHERE x >= lo AND (x < hi OR (bin = k - 1 AND x <= hi))) AS value
FROM bins
"""

BAR_COUNT_MEMBERSHIP_SQL = """
SELECT membership_level AS label, count(*) AS value
FROM shoppers WHERE membership_level IS NOT NULL GROUP BY membership_level
"""

BAR_MEAN_INCOME_BY_MEMBERSHIP_SQL = """
SELECT membership_level AS label,
       avg(CASE WHEN NOT isnan(annual_income) THEN annual_income END) AS value
FROM shoppers WHERE membership_level IS NOT NULL GROUP BY membership_level
"""

PIE_AREA_SHARE_SQL = """
SELECT label, value, 100.0 * value / sum(value) OVER () AS share
FROM (SELECT area AS label, count(*) AS value FROM shoppers WHERE area IS NOT NULL GROUP BY area)
"""

_BOX_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS label, CAST({c} AS DOUBLE) AS v FROM student_scores WHERE {c} IS NOT NULL AND NOT isnan({c})"
    for c in SUBJECTS
)

BOX_SUBJECTS_SQL = f"""
WITH v AS ({_BOX_PARTS}),
q AS (SELECT label, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM v GROUP BY label),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.label,
       min(CASE WHEN v.v BETWEEN f.lo AND f.hi THEN v.v END) AS min, f.q1, f.median, f.q3,
       max(CASE WHEN v.v BETWEEN f.lo AND f.hi THEN v.v END) AS max,
       count(*) FILTER (WHERE v.v < f.lo OR v.v > f.hi) AS outlier_count
FROM f JOIN v ON v.label = f.label
GROUP BY f.label, f.q1, f.median, f.q3
"""

BOX_SUBJECT_OUTLIERS_SQL = f"""
WITH v AS ({_BOX_PARTS}),
q AS (SELECT label, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY label)
SELECT v.label, v.v AS value FROM v JOIN q ON v.label = q.label
WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)
"""

SCATTER_INCOME_VALUE_SQL = """
SELECT median_income AS x, median_house_value AS y FROM housing_blocks
WHERE median_income IS NOT NULL AND NOT isnan(median_income)
  AND median_house_value IS NOT NULL AND NOT isnan(median_house_value)
"""

SCATTER_COLOR_SHOPPERS_SQL = """
SELECT annual_income AS x, CAST(spending_score AS DOUBLE) AS y, membership_level AS color FROM shoppers
WHERE annual_income IS NOT NULL AND NOT isnan(annual_income) AND spending_score IS NOT NULL
  AND membership_level IS NOT NULL
"""

LINE_STUDY_HOURS_TOTAL_SQL = """
SELECT row_number() OVER (ORDER BY study_hours, total) AS pos, study_hours AS x, total AS y FROM student_scores
WHERE study_hours IS NOT NULL AND NOT isnan(study_hours) AND total IS NOT NULL AND NOT isnan(total)
"""

SCATTER_MATRIX_SUBJECTS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS x_col, '{b}' AS y_col, {a} AS x, {b} AS y, class_name AS color FROM student_scores "
    f"WHERE {a} IS NOT NULL AND NOT isnan({a}) AND {b} IS NOT NULL AND NOT isnan({b}) AND class_name IS NOT NULL"
    for a, b in [("chinese", "math"), ("chinese", "english"), ("math", "english")]
)

SERIES_SIZES_SQL = f"SELECT color, count(*) AS n FROM ({SCATTER_COLOR_SHOPPERS_SQL}) GROUP BY color"


def chart_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auto-binned histogram of housing median income, empty bins included."""
    return charts.histogram(read_table(spark, data_dir, "housing_blocks"), "median_income")


def chart_bar_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per membership level (exact text)."""
    return charts.bar_count(read_table(spark, data_dir, "shoppers"), "membership_level")


def chart_bar_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean annual income per membership level."""
    return charts.bar_mean(read_table(spark, data_dir, "shoppers"), "membership_level", "annual_income")


def chart_pie_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per area with percentage shares."""
    return charts.pie(read_table(spark, data_dir, "shoppers"), "area")


def chart_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of the three subject scores."""
    return charts.box(read_table(spark, data_dir, "student_scores"), SUBJECTS)


def chart_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlying subject scores behind the box plot."""
    return charts.box_outliers(read_table(spark, data_dir, "student_scores"), SUBJECTS)


def chart_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median income against median house value, every complete row."""
    return charts.scatter(read_table(spark, data_dir, "housing_blocks"), "median_income", "median_house_value")


def chart_scatter_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual income against spending score, coloured by membership level."""
    return charts.scatter(read_table(spark, data_dir, "shoppers"), "annual_income", "spending_score", "membership_level")


def chart_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score against study hours, sorted by hours, with positions."""
    return charts.line(read_table(spark, data_dir, "student_scores"), "study_hours", "total")


def chart_scatter_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise subject-score panels coloured by class."""
    return charts.scatter_matrix(read_table(spark, data_dir, "student_scores"), SUBJECTS, "class_name")


def chart_series_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per membership-level series of the coloured income/score scatter."""
    return charts.series_sizes(chart_scatter_color(spark, data_dir))
