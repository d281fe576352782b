"""Session helpers: a local session for tests and scripts, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings this library is tested with."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tabulon")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is read as is. Only when it is
    unset (a local run or a test) is a fresh local folder created and registered.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tabulon-ckpt-")
    sc.setCheckpointDir(local)
    return local


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for datasets, logs and exports."""
    return "/".join([checkpoint_root(spark), "tabulon", *parts])


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, never used path under the work folder (one per export or build)."""
    return work_folder(spark, kind, uuid.uuid4().hex)


def local_fs_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def filesystem_of(uri: str):
    """A pyarrow filesystem and the path in it, for a local path or a storage URI (hdfs, s3, ...)."""
    from pyarrow import fs

    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), local_fs_path(uri)
    return fs.FileSystem.from_uri(uri)


def read_blocks(folder: str, size: int):
    """The rows of a folder of Parquet files as Arrow batches of at most ``size``, read one by one inside a task."""
    import pyarrow.parquet as pq
    from pyarrow import fs

    files, path = filesystem_of(folder)
    for file in sorted(info.path for info in files.get_file_info(fs.FileSelector(path)) if info.path.endswith(".parquet")):
        with files.open_input_file(file) as source:
            yield from pq.ParquetFile(source).iter_batches(batch_size=size)


def create_once(spark: SparkSession, path: str) -> bool:
    """Create the empty file ``path``; False if it is there already. Of several callers at once only one gets True.

    The local file system and HDFS guarantee this; other storage does as far as its Hadoop connector's
    ``create`` without overwriting is atomic.
    """
    if path.startswith("file:") or "://" not in path:
        local = local_fs_path(path)
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            os.close(os.open(local, os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return False
        return True
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(place, False).close()
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in error.java_exception.getClass().getName():
            raise
        return False
    return True
