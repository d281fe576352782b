"""Cleaning jobs over the ingested customer, grade and housing tables.

Jobs whose result is a new state of a dataset save it as a new version (never over the
version read) and return the saved version, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import col, present
from tabulon.operators import charts, cleaning
from tabulon.plans.common import SHOPPERS_NUMERIC, SUBJECTS, read_table
from tabulon.sources.logs import ServiceLogs
from tabulon.sources.store import DatasetStore

SHOPPERS_COLUMNS = [
    "shopper_id", "age", "annual_income", "spending_score", "purchase_frequency",
    "avg_order_value", "membership_level", "area", "last_purchase_days",
]
SHOPPERS_DOUBLE = ["age", "annual_income", "avg_order_value", "last_purchase_days"]
SHOPPERS_BIGINT = ["shopper_id", "spending_score", "purchase_frequency"]
SHOPPERS_TEXT = ["membership_level", "area"]


def _present_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if c in SHOPPERS_DOUBLE + STUDENT_DOUBLE else f"({c} IS NOT NULL)"


STUDENT_DOUBLE = ["chinese", "math", "english", "attendance", "study_hours", "total"]


def _fill_sql(stat: str) -> str:
    """SQL filling every numeric shoppers column with a statistic of its present values."""
    def agg(c):
        v = f"CASE WHEN {_present_sql(c)} THEN CAST({c} AS DOUBLE) END"
        return f"avg({v})" if stat == "mean" else f"quantile_cont({v}, 0.5)"

    stats = ", ".join(f"{agg(c)} AS s_{c}" for c in SHOPPERS_NUMERIC)
    cols = []
    for c in SHOPPERS_COLUMNS:
        if c in SHOPPERS_DOUBLE:
            cols.append(f"CASE WHEN NOT {_present_sql(c)} THEN s_{c} ELSE {c} END AS {c}")
        elif c in SHOPPERS_BIGINT:
            cols.append(f"CASE WHEN {c} IS NULL THEN CAST(round(s_{c}) AS BIGINT) ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM shoppers, (SELECT {stats} FROM shoppers) s"


FILL_MEAN_SHOPPERS_SQL = _fill_sql("mean")
FILL_MEDIAN_SHOPPERS_SQL = _fill_sql("median")


def _mode_sql(c: str) -> str:
    return (
        f"(SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM shoppers WHERE {_present_sql(c)} GROUP BY {c}) "
        f"ORDER BY n DESC, v LIMIT 1)"
    )


FILL_MODE_SHOPPERS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN NOT {_present_sql(c)} THEN {_mode_sql(c)} ELSE {c} END AS {c}" for c in SHOPPERS_COLUMNS
) + " FROM shoppers"

DROP_MISSING_SHOPPERS_SQL = "SELECT * FROM shoppers WHERE " + " AND ".join(_present_sql(c) for c in SHOPPERS_COLUMNS)


def _iqr_keep_sql(table: str, columns: list[str]) -> str:
    fences = ", ".join(
        f"quantile_cont(CASE WHEN {_present_sql(c)} THEN CAST({c} AS DOUBLE) END, 0.25) AS q1_{c}, "
        f"quantile_cont(CASE WHEN {_present_sql(c)} THEN CAST({c} AS DOUBLE) END, 0.75) AS q3_{c}"
        for c in columns
    )
    keep = " AND ".join(
        f"{_present_sql(c)} AND {c} >= q1_{c} - 1.5 * (q3_{c} - q1_{c}) AND {c} <= q3_{c} + 1.5 * (q3_{c} - q1_{c})"
        for c in columns
    )
    return f"SELECT t.* FROM {table} t, (SELECT {fences} FROM {table}) f WHERE {keep}"


def _zscore_keep_sql(table: str, columns: list[str]) -> str:
    stats = ", ".join(
        f"avg(CASE WHEN {_present_sql(c)} THEN CAST({c} AS DOUBLE) END) AS m_{c}, "
        f"stddev_pop(CASE WHEN {_present_sql(c)} THEN CAST({c} AS DOUBLE) END) AS s_{c}"
        for c in columns
    )
    keep = " AND ".join(f"{_present_sql(c)} AND s_{c} > 0 AND abs({c} - m_{c}) / s_{c} < 3" for c in columns)
    return f"SELECT t.* FROM {table} t, (SELECT {stats} FROM {table}) f WHERE {keep}"


IQR_FILTER_SHOPPERS_SQL = _iqr_keep_sql("shoppers", SHOPPERS_NUMERIC)
ZSCORE_FILTER_SHOPPERS_SQL = _zscore_keep_sql("shoppers", SHOPPERS_NUMERIC)
DISTINCT_SHOPPERS_SQL = "SELECT DISTINCT * FROM shoppers"
CLEANED_SHOPPERS_SQL = (
    f"WITH filled AS ({FILL_MEAN_SHOPPERS_SQL}), "
    f"kept AS ({_iqr_keep_sql('filled', SHOPPERS_NUMERIC)}) SELECT DISTINCT * FROM kept"
)
MISSING_REPORT_SHOPPERS_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, count(*) FILTER (WHERE NOT {_present_sql(c)}) AS missing, "
    f"count(*) AS n_rows FROM shoppers"
    for i, c in enumerate(SHOPPERS_COLUMNS)
)
OUTLIER_REPORT_SHOPPERS_SQL = f"""
SELECT method, b AS rows_before, a AS rows_after, b - a AS removed, round(100.0 * (b - a) / b, 2) AS removed_pct
FROM (SELECT 'iqr' AS method, (SELECT count(*) FROM shoppers) AS b, (SELECT count(*) FROM ({IQR_FILTER_SHOPPERS_SQL})) AS a
      UNION ALL
      SELECT 'zscore', (SELECT count(*) FROM shoppers), (SELECT count(*) FROM ({ZSCORE_FILTER_SHOPPERS_SQL})))
"""
AGE_INCOME_PAIRS_SQL = (
    "SELECT age, annual_income FROM shoppers WHERE age IS NOT NULL AND NOT isnan(age) "
    "AND annual_income IS NOT NULL AND NOT isnan(annual_income)"
)
CLASS_SUBJECT_MEANS_AFTER_FILL_SQL = """
WITH m AS (SELECT avg(CASE WHEN NOT isnan(chinese) THEN chinese END) AS c,
                  avg(CASE WHEN NOT isnan(math) THEN math END) AS m,
                  avg(CASE WHEN NOT isnan(english) THEN english END) AS e FROM student_scores),
f AS (SELECT class_name,
             CASE WHEN chinese IS NULL OR isnan(chinese) THEN m.c ELSE chinese END AS chinese,
             CASE WHEN math IS NULL OR isnan(math) THEN m.m ELSE math END AS math,
             CASE WHEN english IS NULL OR isnan(english) THEN m.e ELSE english END AS english
      FROM student_scores, m)
SELECT class_name, 'chinese' AS subject, avg(chinese) AS mean_score FROM f GROUP BY class_name
UNION ALL SELECT class_name, 'math', avg(math) FROM f GROUP BY class_name
UNION ALL SELECT class_name, 'english', avg(english) FROM f GROUP BY class_name
"""
MEMBERSHIP_SHARE_AFTER_DEDUP_SQL = """
SELECT label, value, 100.0 * value / sum(value) OVER () AS share
FROM (SELECT membership_level AS label, count(*) AS value FROM (SELECT DISTINCT * FROM shoppers)
      WHERE membership_level IS NOT NULL GROUP BY membership_level)
"""
HOUSING_OUTLIER_PROFILE_SQL = (
    "SELECT ocean_proximity AS category, count(*) AS n, avg(median_house_value) AS mean_value FROM ("
    + _iqr_keep_sql("housing_blocks", ["median_income", "median_house_value"])
    + ") GROUP BY ocean_proximity"
)
STUDENT_OUTLIER_SCREEN_SQL = (
    "WITH kept AS (" + _zscore_keep_sql("student_scores", ["math", "attendance"]) + ") "
    "SELECT b.class_name, b.n AS n_before, coalesce(a.n, 0) AS n_after FROM "
    "(SELECT class_name, count(*) AS n FROM student_scores GROUP BY class_name) b "
    "LEFT JOIN (SELECT class_name, count(*) AS n FROM kept GROUP BY class_name) a ON a.class_name IS NOT DISTINCT FROM b.class_name"
)


def _save_version(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    store = DatasetStore(spark)
    version, _ = store.save(df, name)
    return store.load(name, version)


def fill_missing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean imputation of every numeric column; saved as a new dataset version."""
    filled = cleaning.fill_missing(read_table(spark, data_dir, "shoppers"), "mean")
    return _save_version(spark, filled, "shoppers")


def fill_missing_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median imputation of every numeric column."""
    return cleaning.fill_missing(read_table(spark, data_dir, "shoppers"), "median")


def fill_missing_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode imputation of every column, text included."""
    return cleaning.fill_missing(read_table(spark, data_dir, "shoppers"), "mode")


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without any missing value."""
    return cleaning.fill_missing(read_table(spark, data_dir, "shoppers"), "drop")


def remove_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inside the 1.5 IQR fences of every numeric column."""
    return cleaning.remove_outliers(read_table(spark, data_dir, "shoppers"), "iqr")


def remove_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with |z| < 3 in every numeric column."""
    return cleaning.remove_outliers(read_table(spark, data_dir, "shoppers"), "zscore")


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct row; saved as a new dataset version."""
    deduped = cleaning.drop_duplicates(read_table(spark, data_dir, "shoppers"))
    return _save_version(spark, deduped, "shoppers")


def clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job (mean fill, IQR outliers, de-dup) saved as a new version and logged."""
    source = read_table(spark, data_dir, "shoppers")
    cleaned, report = cleaning.clean(source, cleaning.CleanSpec(fill="mean", outliers="iqr", dedup=True))
    store = DatasetStore(spark)
    version, _ = store.save(cleaned, "shoppers")
    result = store.load("shoppers", version)
    report.rows["drop_duplicates"] = result.count()
    details = ", ".join(f"{k}={v}" for k, v in report.rows.items())
    ServiceLogs(spark).log_operation("shoppers", "clean", f"steps={'+'.join(report.steps)}; rows: {details}")
    return result


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the customer table."""
    return cleaning.missing_report(read_table(spark, data_dir, "shoppers"))


def outlier_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by the IQR and z-score methods."""
    return cleaning.outlier_report(read_table(spark, data_dir, "shoppers"))


def drop_missing_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and income pairs where both are present."""
    df = read_table(spark, data_dir, "shoppers").select("age", "annual_income")
    return cleaning.drop_missing(df)


def student_class_means_after_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per class and subject after mean imputation."""
    filled = cleaning.fill_missing(read_table(spark, data_dir, "student_scores"), "mean")
    entries = F.array(*[F.struct(F.lit(s).alias("subject"), col(s).alias("score")) for s in SUBJECTS])
    long = filled.select("class_name", F.explode(entries).alias("e")).select("class_name", "e.subject", "e.score")
    return long.groupBy("class_name", "subject").agg(F.avg("score").alias("mean_score"))


def membership_share_after_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership level shares over distinct customer rows."""
    deduped = cleaning.drop_duplicates(read_table(spark, data_dir, "shoppers"))
    return charts.pie(deduped, "membership_level")


def housing_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks per proximity category after removing income and value outliers."""
    kept = cleaning.remove_outliers(read_table(spark, data_dir, "housing_blocks"), "iqr", ["median_income", "median_house_value"])
    return kept.groupBy(F.col("ocean_proximity").alias("category")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("median_house_value").alias("mean_value")
    )


def student_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per class before and after a z-score screen on math and attendance.

    Both counts come from one aggregate: the keep-predicate is a literal expression.
    """
    df = read_table(spark, data_dir, "student_scores")
    keep = cleaning.outlier_condition(df, "zscore", ["math", "attendance"])
    return df.groupBy("class_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_before"), F.count_if(keep).cast("bigint").alias("n_after")
    )
