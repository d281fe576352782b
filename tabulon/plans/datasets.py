"""Dataset jobs: ingest an uploaded file, export to CSV and read back, versioned saves."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import nan_to_null
from tabulon.operators import cleaning
from tabulon.operators.synth import planted_customers, planted_grades
from tabulon.sources import files
from tabulon.sources.logs import ServiceLogs
from tabulon.sources.store import DatasetStore, export_csv, read_exported_csv
from tabulon.session import fresh_folder

SHOPPERS_NAN_AS_NULL_SQL = """
SELECT shopper_id, CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
  CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income, spending_score, purchase_frequency,
  CASE WHEN isnan(avg_order_value) THEN NULL ELSE avg_order_value END AS avg_order_value, membership_level, area,
  CASE WHEN isnan(last_purchase_days) THEN NULL ELSE last_purchase_days END AS last_purchase_days
FROM shoppers
"""
DISTINCT_SHOPPERS_NAN_AS_NULL_SQL = f"SELECT DISTINCT * FROM ({SHOPPERS_NAN_AS_NULL_SQL})"


def ingest_file(spark: SparkSession, path: str, dataset: str, fmt: str | None = None) -> DataFrame:
    """Read an uploaded file of a supported format, save it as a new dataset version,
    register the upload with its row and column counts and log it; returns the saved version."""
    df = files.read_upload(spark, path, fmt)
    store = DatasetStore(spark)
    version, _ = store.save(df, dataset)
    saved = store.load(dataset, version)
    n = saved.count()
    logs = ServiceLogs(spark)
    logs.register_upload(dataset, path.rstrip("/").rsplit("/", 1)[-1], n, len(saved.columns))
    logs.log_operation(dataset, "upload", f"{dataset} v{version}: {n} rows, {len(saved.columns)} columns")
    return saved


def ingest_parquet_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table ingested as an uploaded Parquet file (NaN becomes NULL)."""
    return ingest_file(spark, f"{data_dir.rstrip('/')}/shoppers.parquet", "shoppers_upload", "parquet")


def export_roundtrip(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Export ``df`` to a new CSV folder and read it back with the same column names and types."""
    clean = nan_to_null(df)
    path = export_csv(clean, fresh_folder(spark, "exports"))
    ServiceLogs(spark).log_operation(path.rsplit("/", 1)[-1], "export", f"csv export to {path}")
    return read_exported_csv(spark, path, clean.schema)


def export_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table exported as CSV and read back."""
    return export_roundtrip(spark, spark.read.parquet(f"{data_dir.rstrip('/')}/shoppers.parquet"))


def dataset_version_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the customer table as version 1 of a new dataset, its de-duplicated rows as
    version 2 beside it, and load the latest version."""
    store = DatasetStore(spark)
    name = f"shoppers_{uuid.uuid4().hex[:12]}"
    v1, _ = store.save(nan_to_null(spark.read.parquet(f"{data_dir.rstrip('/')}/shoppers.parquet")), name)
    v2, _ = store.save(cleaning.drop_duplicates(store.load(name, v1)), name)
    return store.load(name).select("*", F.lit(v2).alias("_v")).drop("_v")


def planted_test_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded synthetic customer table as large as the customer table (seed 42)."""
    n = spark.read.parquet(f"{data_dir.rstrip('/')}/shoppers.parquet").count()
    return planted_customers(spark, n, seed=42)


def planted_grade_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """A synthetic grade sheet as large as the student table."""
    return planted_grades(spark, spark.read.parquet(f"{data_dir.rstrip('/')}/student_scores.parquet").count())
