"""Versioned datasets and CSV export.

A dataset is a list of immutable Parquet folders. Saving writes a *new* folder with a unique
name (never the folder being read: Spark is lazy, and overwriting its own input destroys
it), and only after the write job committed is a row appended to the version log. Loading
takes the highest published version. Readers therefore never see a half-written version.
Many small datasets, such as one for each upload session, share a folder that is sorted by their
names; each still has versions of its own.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulon.session import create_once, work_folder
from tabulon.sources.csv_text import read_csv_texts

VERSION_LOG_SCHEMA = "dataset string, version bigint, path string, n_rows bigint, created_at timestamp, name_column string"
SESSION_ID = re.compile(r"^[0-9a-f]{32}$")


class DatasetStore:
    """Named, versioned Parquet datasets under ``root`` (shared storage)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or work_folder(spark, "datasets")).rstrip("/")
        self.log_path = f"{self.root}/_versions"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(VERSION_LOG_SCHEMA).option("recursiveFileLookup", True).parquet(self.log_path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _append(self, entries: DataFrame) -> None:
        """Adds rows to the version log, in a folder of their own: jobs that commit to one folder at once disturb each other."""
        entries.write.mode("errorifexists").parquet(f"{self.log_path}/{uuid.uuid4().hex}")

    def versions(self, name: str) -> DataFrame:
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], VERSION_LOG_SCHEMA)
        return log.where(F.col("dataset") == name)

    def _published(self, name: str, version: int | None = None) -> Row:
        found = self.versions(name) if version is None else self.versions(name).where(F.col("version") == version)
        row = found.orderBy(F.col("version").desc(), F.col("created_at").desc(), F.col("path").desc()).first()
        if row is None:
            raise ValueError(f"dataset {name!r} has no version {'' if version is None else version}".strip())
        return row

    def save(self, df: DataFrame, name: str) -> tuple[int, str]:
        """Write ``df`` as the next version of ``name``; publish it once the write committed.

        Writers that save one name at once get different numbers: each claims its own by a marker file that
        only one can create. A number whose writer failed before publishing stays unused.
        """
        if not name or "/" in name:
            raise ValueError(f"invalid dataset name: {name!r}")
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        n_rows = self.spark.read.schema(df.schema).parquet(path).count()
        version = (self.versions(name).agg(F.max("version")).first()[0] or 0) + 1
        while not create_once(self.spark, f"{self.root}/_claims/{name}/{version}"):
            version += 1
        entry = self.spark.createDataFrame(
            [(name, version, path, n_rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), None)], VERSION_LOG_SCHEMA
        )
        self._append(entry.coalesce(1))
        return version, path

    def save_each(self, df: DataFrame, name_column: str, order: list[str], names: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Write one dataset for each value of ``name_column``, all into one folder, and publish each.

        ``names`` lists the datasets, also those without a row, in a column of that name. Rows are
        rebalanced by name: adaptive execution fills tasks with many small datasets and splits a large
        one over several. Sorted files let a reader of one dataset skip the others. Returns the published
        version log rows.
        """
        path = f"{self.root}/_shared/{uuid.uuid4().hex}"
        df.hint("rebalance", name_column).sortWithinPartitions(name_column, *order).write.mode("errorifexists").parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        counts = saved.groupBy(name_column).agg(F.count(F.lit(1)).alias("n_rows"))
        log = self._log()
        known = self.spark.createDataFrame([], VERSION_LOG_SCHEMA) if log is None else log
        last = known.groupBy(F.col("dataset").alias(name_column)).agg(F.max("version").alias("last"))
        entries = names.select(name_column).distinct().join(counts, name_column, "left").join(last, name_column, "left").select(
            F.col(name_column).alias("dataset"),
            (F.coalesce("last", F.lit(0)) + 1).cast("bigint").alias("version"),
            F.lit(path).alias("path"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.current_timestamp().alias("created_at"),
            F.lit(name_column).alias("name_column"),
        )
        entries = entries.checkpoint(eager=True)
        self._append(entries)
        return saved, entries

    def load(self, name: str, version: int | None = None) -> DataFrame:
        """Load the latest (or a given) published version; ValueError when there is none."""
        found = self._published(name, version)
        df = self.spark.read.parquet(found["path"])
        return df if found["name_column"] is None else df.where(F.col(found["name_column"]) == name).drop(found["name_column"])

    def load_each(self, names: DataFrame) -> DataFrame:
        """The latest version of each dataset that :meth:`save_each` wrote, for the names in the one column of ``names``.

        Returns their rows with that column. The driver lists only the folders, one for each call that saved them.
        ValueError when one of the names has no such version.
        """
        column = names.columns[0]
        log = self._log()
        known = self.spark.createDataFrame([], VERSION_LOG_SCHEMA) if log is None else log
        latest = known.where(F.col("name_column") == column).groupBy(F.col("dataset").alias(column)).agg(
            F.max_by("path", F.struct("version", "created_at", "path")).alias("_path")
        )
        found = names.distinct().join(latest, column, "left").checkpoint(eager=True)
        unknown = found.where("_path IS NULL").first()
        if unknown is not None:
            raise ValueError(f"dataset {unknown[column]!r} has no version")
        paths = [r["_path"] for r in found.select("_path").distinct().collect()]
        if not paths:
            raise ValueError("no dataset named")
        folder = F.regexp_extract("_metadata.file_path", "/_shared/([0-9a-f]+)/", 1)
        rows = self.spark.read.parquet(*paths).withColumn("_folder", folder)
        wanted = found.select(column, F.regexp_extract("_path", "([0-9a-f]+)$", 1).alias("_folder"))
        return rows.join(wanted, [column, "_folder"], "left_semi").drop("_folder")


def load_session_dataset(store: DatasetStore, session_id: str) -> DataFrame:
    """Load the dataset of an upload session, validating the id first."""
    if not SESSION_ID.match(session_id or ""):
        raise ValueError(f"invalid session id: {session_id!r}")
    return store.load(session_id)


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a CSV folder: header row, UTF-8 without BOM, NULL as an empty field.

    Text is quoted when it holds a comma, quote, line break or leading/trailing space, with its quotes
    doubled, and an empty string is written as ``""`` so it reads back as text, not NULL. Doubles are
    written with full precision. The folder must not exist yet (one folder per export).
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`export_csv` back with the given schema, line breaks in texts included."""
    texts = read_csv_texts(spark, path)
    return texts.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])
