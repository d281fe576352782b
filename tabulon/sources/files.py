"""Reading uploaded files of the supported formats into typed DataFrames.

CSV, JSON Lines and Parquet use Spark's splittable readers. A JSON array, a Feather file,
a ZIP archive or an XLSX workbook is a single document, so those scale by file count: a
folder of them is read with one task per file (``binaryFile`` + ``mapInArrow`` /
``mapInPandas``), never by gathering files on the driver.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import posixpath
import shutil
import uuid
import zipfile
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.columns import nan_to_null
from tabulon.session import filesystem_of, fresh_folder, work_folder
from tabulon.sources.csv_text import columns_by_header, read_csv_texts
from tabulon.sources.uploads import BOOL_PATTERN, DECIMAL_PATTERN, INT_PATTERN, NULL_MARKERS, SUPPORTED_FORMATS

TABLE_MEMBER_FORMATS = ("csv", "json", "jsonl", "parquet", "feather", "xlsx", "xls")


def extension(path: str) -> str:
    name = posixpath.basename(path.rstrip("/"))
    return name.rsplit(".", 1)[1].lower() if "." in name else ""


def infer_and_cast(df: DataFrame) -> DataFrame:
    """Type all-text columns the way a whole-column reader does.

    Missing-value markers become NULL; a column is bigint if every value is an integer,
    else double if every value is a decimal number, else boolean if every value is
    true/false (any case), else string; a column without values is double. One aggregate
    job decides all columns, then a single projection casts.
    """
    cols = df.columns
    clean = df.select(*[F.when(F.col(f"`{c}`").isin(*NULL_MARKERS), None).otherwise(F.col(f"`{c}`")).alias(c) for c in cols])
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(INT_PATTERN)).alias(f"i{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(BOOL_PATTERN)).alias(f"b{i}"),
        ]
    row = clean.agg(*aggs).first()
    out = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        if row[f"n{i}"] == 0 or (row[f"i{i}"] > 0 and row[f"d{i}"] == 0):
            out.append(v.try_cast("double").alias(c))
        elif row[f"i{i}"] == 0:
            out.append(v.try_cast("bigint").alias(c))
        elif row[f"b{i}"] == 0:
            out.append(F.lower(v).try_cast("boolean").alias(c))
        else:
            out.append(v.alias(c))
    return clean.select(*out)


def read_csv_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV with a header row: read as text (a stray marker never flips a column to text
    by accident), markers to NULL, then whole-column inference. A UTF-8 BOM is dropped."""
    return infer_and_cast(read_csv_texts(spark, path))


def read_upload(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read an uploaded table by its (lower-cased) extension; ValueError if unsupported."""
    kind = (fmt or extension(path)).lower()
    if kind not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported file format: {kind!r}; expected one of {', '.join(SUPPORTED_FORMATS)}")
    if kind == "csv":
        return read_csv_inferred(spark, path)
    if kind == "jsonl":
        return nan_to_null(spark.read.json(path))
    if kind == "json":
        return nan_to_null(spark.read.option("multiLine", True).json(path))
    if kind == "parquet":
        return nan_to_null(spark.read.parquet(path))
    if kind == "feather":
        return read_feather_folder(spark, path)
    if kind == "zip":
        return read_zip_upload(spark, path)
    if kind == "xlsx":
        return read_xlsx(spark, path)
    raise ValueError("legacy .xls workbooks are not readable here; save the sheet as .xlsx or .csv")


# ------------------------------------------------------------------ Feather (Arrow IPC)


def _feather_schema(files: DataFrame) -> T.StructType:
    """Spark schema of the first Feather file, read in a task (only the schema comes back)."""
    import pyarrow.ipc as ipc

    def schema_of(batches):
        for batch in batches:
            for content in batch.column("content").to_pylist():
                schema = ipc.open_file(io.BytesIO(content)).schema
                yield pa.RecordBatch.from_pydict({"schema": [schema.serialize().to_pybytes()]})
                return

    row = files.orderBy("path").limit(1).mapInArrow(schema_of, "schema binary").first()
    if row is None:
        raise ValueError("no Feather files found")
    return _arrow_to_spark(ipc.read_schema(pa.py_buffer(row["schema"])))


def _arrow_to_spark(schema: pa.Schema) -> T.StructType:
    from pyspark.sql.pandas.types import from_arrow_schema

    return from_arrow_schema(schema)


def read_feather_folder(spark: SparkSession, path: str) -> DataFrame:
    """Union of all Feather files under ``path`` (one file per task), NaN turned into NULL.

    The schema comes from the first file; every file must match it.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.feather").load(path).select("path", "content")
    schema = _feather_schema(files)
    names = [f.name for f in schema.fields]

    def read_files(batches):
        import pyarrow.feather as feather

        for batch in batches:
            for content in batch.column("content").to_pylist():
                table = feather.read_table(io.BytesIO(content))
                if table.column_names != names:
                    raise ValueError(f"Feather file columns {table.column_names} differ from {names}")
                for rb in table.to_batches():
                    yield rb

    return nan_to_null(files.repartition(files.rdd.getNumPartitions() or 1).mapInArrow(read_files, schema))


# ------------------------------------------------------------------ ZIP


def zip_table_members(names: list[str]) -> list[str]:
    """Members of an archive that are readable tables (nested archives are not)."""
    return [n for n in names if not n.endswith("/") and extension(n) in TABLE_MEMBER_FORMATS]


def read_zip_upload(spark: SparkSession, path: str) -> DataFrame:
    """Read ZIP archive(s) that must each hold exactly one supported table file.

    Each task extracts the members of its archives into one folder, which is then read with the
    reader of their format; columns are matched by name and typed by their values in all archives. An
    archive with zero or several table members raises ValueError naming them, before any row is read.
    """
    folder = work_folder(spark, "unzipped", uuid.uuid4().hex)
    archives = spark.read.format("binaryFile").load(path).select("path", "content")

    def extract(batches):
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as zf:
                    members = zip_table_members(zf.namelist())
                    if len(members) == 1:
                        # named after its archive, so that a task that runs again writes the same file
                        filesystem, inner = filesystem_of(f"{folder}/{hashlib.sha256(archive.encode()).hexdigest()}.{extension(members[0])}")
                        filesystem.create_dir(posixpath.dirname(inner), recursive=True)
                        with zf.open(members[0]) as src, filesystem.open_output_stream(inner) as dst:
                            shutil.copyfileobj(src, dst, 1 << 20)
                yield pa.RecordBatch.from_pydict({"archive": [archive], "members": pa.array([members], pa.list_(pa.string()))})

    found = archives.mapInArrow(extract, "archive string, members array<string>")
    wrong = F.when(F.size("members") != 1, F.struct("archive", "members"))
    kind = F.lower(F.substring_index(F.get("members", F.lit(0)), ".", -1))
    report = found.agg(F.count("*").alias("n"), F.min(wrong).alias("wrong"), F.collect_set(F.when(F.size("members") == 1, kind)).alias("kinds")).first()
    if not report["n"]:
        raise ValueError(f"no archive found at {path}")
    if report["wrong"]:
        archive, members = report["wrong"]
        raise ValueError(f"archive {archive} must hold exactly one table file; found {len(members)}: {', '.join(members) or 'none'}")
    if len(report["kinds"]) != 1:
        raise ValueError(f"archives hold tables of different formats: {sorted(report['kinds'])}")
    return read_upload(spark, folder, report["kinds"][0])


# ------------------------------------------------------------------ XLSX

_SHEET = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _col_index(ref: str) -> int:
    n = 0
    for letter in ref.rstrip("0123456789"):
        n = n * 26 + ord(letter.upper()) - 64
    return n - 1


def _elements(archive: zipfile.ZipFile, member: str, tag: str):
    """The elements ``tag`` of an XML member, one after the other; each is dropped once the next is asked for."""
    around: list[ET.Element] = []
    with archive.open(member) as source:
        for event, element in ET.iterparse(source, ("start", "end")):
            if event == "start":
                around.append(element)
                continue
            around.pop()
            if element.tag == _SHEET + tag:
                yield element
                around[-1].clear()


def _texts(element: ET.Element) -> str:
    return "".join(t.text or "" for t in element.iter(_SHEET + "t"))


def xlsx_first_sheet_rows(content):
    """Cell texts of the first worksheet of a workbook, row by row (values only, no formulas).

    ``content`` is a workbook's bytes or a binary stream. Of the sheet, one row is held at a time; texts that
    cells share are held together, as the format keeps them apart.
    """
    with zipfile.ZipFile(io.BytesIO(content) if isinstance(content, bytes) else content) as zf:
        shared = [_texts(si) for si in _elements(zf, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in zf.namelist() else []
        first = ET.fromstring(zf.read("xl/workbook.xml")).find(f"{_SHEET}sheets/{_SHEET}sheet")
        target = "xl/worksheets/sheet1.xml"
        if first is not None and "xl/_rels/workbook.xml.rels" in zf.namelist():
            places = {rel.get("Id"): rel.get("Target") for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))}
            if first.get(_REL) in places:
                target = posixpath.normpath(posixpath.join("/xl", places[first.get(_REL)]))[1:]
        for row in _elements(zf, target, "row"):
            cells: list[str | None] = []
            for c in row.iter(_SHEET + "c"):
                kind, v = c.get("t"), c.find(_SHEET + "v")
                text = _texts(c) if kind == "inlineStr" else None if v is None else v.text
                if text is not None and kind in ("s", "b"):
                    text = shared[int(text)] if kind == "s" else "true" if text == "1" else "false"
                at = _col_index(c.get("r")) if c.get("r") else len(cells)
                cells += [None] * (at + 1 - len(cells))
                cells[at] = text
            yield cells


def read_xlsx(spark: SparkSession, path: str) -> DataFrame:
    """First sheet of each workbook under ``path``, first row as header, one task per file.

    Workbooks with other headers are matched by column name. Cells are read as text, written to the shared
    work folder once and typed with the whole-column rule of :func:`infer_and_cast`.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")

    def parse(batches):
        for batch in batches:
            for workbook, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                header, rows = True, xlsx_first_sheet_rows(pa.BufferReader(content.as_buffer()))
                for rows in itertools.batched(itertools.dropwhile(lambda row: not any(row), rows), 4_000):
                    columns = [[workbook] * len(rows), [header, *[False] * (len(rows) - 1)], pa.array(rows, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_pydict(dict(zip(("path", "header", "cells"), columns)))
                    header = False

    folder = fresh_folder(spark, "xlsx")
    files.mapInArrow(parse, "path string, header boolean, cells array<string>").write.parquet(folder)
    return infer_and_cast(columns_by_header(spark.read.parquet(folder), path))
