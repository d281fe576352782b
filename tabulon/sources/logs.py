"""Append-only service logs: operation log, upload registry, analysis history.

Rows are appended as new Parquet files (never rewritten in place). The upload registry is
an upsert log: the current row per session is read through
:func:`tabulon.operators.history.current_registry`.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import work_folder

OPERATION_LOG_SCHEMA = "record_id string, file_name string, operation string, details string, created_at timestamp"
UPLOADS_SCHEMA = "upload_id string, session_id string, file_name string, upload_time timestamp, row_count bigint, col_count int"
ANALYSIS_SCHEMA = (
    "run_id string, session_id string, method string, params_json string, inertia double, "
    "metrics_json string, created_at timestamp"
)


def _now():
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class ServiceLogs:
    """The three log tables under ``root`` (shared storage)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or work_folder(spark, "logs")).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(self.path(table))

    def read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def log_operation(self, file_name: str, operation: str, details: str | None) -> None:
        row = [(uuid.uuid4().hex, file_name, operation, details, _now())]
        self._append(self.spark.createDataFrame(row, OPERATION_LOG_SCHEMA).coalesce(1), "operation_log")

    def log_operations(self, rows: DataFrame) -> None:
        """Append one entry per row of ``rows`` (file_name, operation, details), distributed."""
        self._append(
            rows.select(
                F.expr("uuid()").alias("record_id"), "file_name", "operation", "details",
                F.current_timestamp().cast("timestamp").alias("created_at"),
            ),
            "operation_log",
        )

    def register_uploads(self, rows: DataFrame) -> None:
        """Append registry rows (session_id, file_name, upload_time, row_count, col_count)."""
        self._append(
            rows.select(
                F.expr("uuid()").alias("upload_id"), "session_id", "file_name",
                F.col("upload_time").cast("timestamp"), F.col("row_count").cast("bigint"), F.col("col_count").cast("int"),
            ),
            "uploads",
        )

    def register_upload(self, session_id: str, file_name: str, row_count: int, col_count: int) -> None:
        row = [(uuid.uuid4().hex, session_id, file_name, _now(), int(row_count), int(col_count))]
        self._append(self.spark.createDataFrame(row, UPLOADS_SCHEMA).coalesce(1), "uploads")

    def log_analysis(self, session_id: str, method: str, params: dict, inertia: float | None, metrics: dict) -> None:
        self.log_analyses([(session_id, method, params, inertia, metrics)])

    def log_analyses(self, runs: list[tuple[str, str, dict, float | None, dict]]) -> None:
        """Append several runs (session_id, method, params, inertia, metrics) in one write."""
        rows = [(uuid.uuid4().hex, session, method, json.dumps(params), inertia, json.dumps(metrics), _now()) for session, method, params, inertia, metrics in runs]
        self._append(self.spark.createDataFrame(rows, ANALYSIS_SCHEMA).coalesce(1), "analysis_runs")
