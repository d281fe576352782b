"""Shared helpers for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOPPERS_NUMERIC = ["shopper_id", "age", "annual_income", "spending_score", "purchase_frequency", "avg_order_value", "last_purchase_days"]
HOUSING_FEATURES = [
    "longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms",
    "population", "households", "median_income", "median_house_value",
]
SUBJECTS = ["chinese", "math", "english"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def missing_sql(c: str) -> str:
    """SQL predicate: NULL, or NaN (for double columns)."""
    return f"({c} IS NULL OR isnan({c}))"
