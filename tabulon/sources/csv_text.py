"""CSV files whose quoted texts may hold commas, quotes and line breaks, read by many tasks.

Spark cuts a large file into blocks at line ends, and a line end may lie inside a quoted text. So
a first pass notes, for each block, how its last line ends if the block begins outside quotes, and
how if it begins inside. Put together in file order, these tell how every block really begins. A second
pass then reads the blocks at once. Records that lie in one block are done; the parts of the
few others are gathered by the block in which they begin.
"""

from __future__ import annotations

import csv
import io
import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import fresh_folder

#: From a place inside quotes to the end of the quoted text; two quotes stand for one.
_QUOTED = re.compile(r'[^"]*+(?:""[^"]*+)*+"')
#: The next quoted text; only a field that begins with a quote is one.
_OPENING = re.compile(r'[,\r]"')
#: Rows sent to Spark at a time.
_ROWS = 4_000

_CELLS = "path string, header boolean, cells array<string>, owner long, block long, part string"


def ends_inside_quotes(line: str, inside: bool) -> bool:
    """Whether a quoted text is open at the end of ``line``, given whether one is at its start."""
    at = 0
    if not inside and line.startswith('"'):
        inside, at = True, 1
    while True:
        found = _QUOTED.match(line, at) if inside else _OPENING.search(line, at)
        if found is None:
            return inside
        inside, at = not inside, found.end()


def _block_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How blocks end: from outside quotes, from inside, and whether a record can end between."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (path, block), lines in itertools.groupby(rows, key=lambda row: row[:2]):
        outside, inside, whole = False, True, True
        for *_, line in lines:
            outside, inside = ends_inside_quotes(line, outside), ends_inside_quotes(line, inside)
            whole = whole and inside
        yield pa.RecordBatch.from_pydict({"path": [path], "block": [block], "outside": [outside], "inside": [inside], "whole": [whole]})


def _beginnings(blocks: list) -> dict[tuple[str, int], tuple[int | None, bool]]:
    """For each block, where the record began that is open at its start, and whether one is open at its end."""
    out, path, owner = {}, None, None
    for row in sorted(blocks, key=lambda row: (row["path"], row["block"])):
        if row["path"] != path:
            path, owner = row["path"], None
        begin = owner
        if row["outside"] is not None:  # the block holds quotes
            open_after = row["outside"] if begin is None else row["inside"]
            owner = None if not open_after else begin if begin is not None and row["whole"] else row["block"]
        out[path, row["block"]] = begin, owner is not None
    return out


def _pieces(lines: Iterable[str]) -> Iterator[str]:
    """Lines with their ends; a carriage return alone ends a line too."""
    for line in lines:
        line += "\n"
        if 0 <= line.find("\r") < len(line) - 2:
            yield from re.split(r"(?<=\r)(?!\n)", line)
        else:
            yield line


def _parsed(lines: Iterable[str]) -> Iterator[list[str | None]]:
    csv.field_size_limit(1 << 31)
    return csv.reader(lines, quoting=csv.QUOTE_NOTNULL)


def _block_records(lines: Iterator[str], block: int, begin: int | None, open_at_end: bool):
    """Records of a block as rows of ``_CELLS`` without the path."""
    if begin is not None:
        head = []
        for line in lines:
            head.append(line)
            if not ends_inside_quotes(line, True):
                break
        yield False, None, begin, block, "".join(head)
    header, last, seen = block == 0, None, []

    def watched():
        for line in lines:
            seen.append(line)
            yield line

    for cells in _parsed(watched() if open_at_end else lines):
        if cells:
            if last:
                yield header, last[0], None, None, None
                header = False
            last = cells, "".join(seen)
        seen.clear()
    if last and open_at_end:
        yield header, None, block, block, last[1]
    elif last:
        yield header, last[0], None, None, None


def _records(beginnings):
    def read(batches):
        types = [pa.string(), pa.bool_(), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.string()]
        names = ["path", "header", "cells", "owner", "block", "part"]
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (path, block), lines in itertools.groupby(rows, key=lambda row: row[:2]):
            if (path, block) not in beginnings.value:
                raise ValueError(f"{path} was cut into other blocks the second time; set spark.sql.files.minPartitionNum")
            found = _block_records(_pieces(line for *_, line in lines), block, *beginnings.value[path, block])
            for some in itertools.batched(found, _ROWS):
                columns = [[path] * len(some), *zip(*some)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return read


def _rejoined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, header, text in zip(*(column.to_pylist() for column in batch.columns)):
            cells = list(_parsed(io.StringIO(text, newline="")))
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(cells)), pa.array([header] * len(cells)), pa.array(cells, pa.list_(pa.string()))], ["path", "header", "cells"])


def _named(header: list[str | None]) -> list[str]:
    """Column names of a header: an empty one is named by its place, a repeated one gets a number."""
    names: list[str] = []
    for place, name in enumerate(header):
        name = wanted = name or f"_c{place}"
        for n in itertools.count(1):
            if name not in names:
                break
            name = f"{wanted}.{n}"
        names.append(name)
    return names


def columns_by_header(records: DataFrame, source) -> DataFrame:
    """Records of ``cells`` as columns named by the header of their own file.

    ``records`` has ``path``, ``header`` (true for a file's header row, which is not returned) and ``cells``. It is
    read more than once.
    """
    first = records.where("header").groupBy("cells").agg(F.min("path").alias("first")).orderBy("first")
    headers = [r["cells"] for r in first.collect()]  # one for each layout
    if not headers:
        raise ValueError(f"no header row in {source}")
    files = records.where("header")
    names, records = [_named(header) for header in headers], records.where("NOT header")
    if len(headers) == 1:
        return records.select(*[F.get("cells", F.lit(place)).alias(name) for place, name in enumerate(names[0])])
    layouts = F.array(*[F.array(*[F.lit(cell).cast("string") for cell in header]) for header in headers])
    files = files.select("path", F.array_position(layouts, F.col("cells")).alias("layout"))
    every = dict.fromkeys(name for own in names for name in own)
    places = {name: F.array(*[F.lit(own.index(name) if name in own else None).cast("int") for own in names]) for name in every}
    return records.join(files, "path").select(*[F.get("cells", F.get(places[name], (F.col("layout") - 1).cast("int"))).alias(name) for name in every])


def read_csv_texts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The cells of CSV files as text columns named by each file's header row.

    Records are those of Python's ``csv`` module: a field that begins with a quote may hold commas, line
    breaks and doubled quotes, and is kept exactly. An empty field is NULL unless it is quoted. Files are UTF-8, with or
    without a byte-order mark. Empty lines are skipped, missing cells at the end of a record are NULL and surplus ones
    dropped. Files with other headers are matched by name. The cells are written to the shared work folder once.
    The driver keeps an entry for every file block, as it does for any scan.
    """
    text = spark.read.option("lineSep", "\n").text(paths)
    lines = text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.make_valid_utf8("value").alias("line"))
    ends = lines.where(F.contains("line", F.lit('"'))).mapInArrow(_block_ends, "path string, block long, outside boolean, inside boolean, whole boolean")
    blocks = lines.select("path", "block").distinct().join(ends, ["path", "block"], "left").collect()
    beginnings = _beginnings(blocks)
    folder = fresh_folder(spark, "csv")
    lines.mapInArrow(_records(spark.sparkContext.broadcast(beginnings)), _CELLS).write.parquet(folder)
    read = spark.read.schema(_CELLS).parquet(folder)
    records = read.where("part IS NULL").select("path", "header", "cells")
    if any(is_open for _, is_open in beginnings.values()):
        parts = read.where("part IS NOT NULL").groupBy("path", "owner").agg(F.bool_or("header").alias("header"), F.array_sort(F.collect_list(F.struct("block", "part"))).alias("parts"))
        whole = parts.select("path", "header", F.array_join("parts.part", "").alias("text"))
        records = records.unionByName(whole.mapInArrow(_rejoined, "path string, header boolean, cells array<string>"))

    return columns_by_header(records, paths)
