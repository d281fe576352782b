"""CSV files with quoted commas, quotes and line breaks against Python's own csv module."""

import csv
import io
import random

import pytest

from tabulon.sources import csv_text, files
from tabulon.sources.store import export_csv, read_exported_csv

# made-up cells that are easy to misread
CELLS = ["", "plain", 'say "x"', "a,b", "line\nbreak", "line\r\nbreak", '"', '""', ' "x" ', "\n", ",\n,", "é漢", "a\rb", 'x"y,"z', "\n\"\n\"", "1"]


def odd_file(seed: int, rows: int) -> str:
    rng, out = random.Random(seed), io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"]), quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(["id", "first", "second, quoted", "last"])
    for i in range(rows):
        writer.writerow([i, *(rng.choice(CELLS) * rng.choice([1, 1, 1, 40]) for _ in range(3))])
    return out.getvalue()


def python_rows(text: str) -> list[tuple]:
    return sorted(tuple(cell or "" for cell in row) for row in list(csv.reader(io.StringIO(text.removeprefix("﻿"), newline="")))[1:] if row)


@pytest.mark.parametrize("block", ["500b", "128m"])
def test_rows_equal_pythons_csv_wherever_files_are_cut(spark, tmp_path, block):
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        for seed in range(3):
            text = "﻿" * (seed % 2) + odd_file(seed, 60) + 'tail,5" pipe,unquoted "x",\n\nshort\n'
            path = tmp_path / f"{seed}.csv"
            path.write_bytes(text.encode())
            found = csv_text.read_csv_texts(spark, str(path))
            assert found.columns == ["id", "first", "second, quoted", "last"]
            got = [tuple(cell for cell in row if cell is not None) if row[0] == "short" else tuple(cell or "" for cell in row) for row in found.collect()]
            assert sorted(got) == python_rows(text)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_one_text_over_many_blocks(spark, tmp_path):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    try:
        long = "a line, \"quoted\"\r\n" * 200
        with open(tmp_path / "long.csv", "w", newline="") as out:
            csv.writer(out).writerows([["n", "text"], [1, long], [2, "short"], [3, long]])
        assert sorted(map(tuple, csv_text.read_csv_texts(spark, str(tmp_path / "long.csv")).collect())) == [("1", long), ("2", "short"), ("3", long)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_files_are_matched_by_their_own_headers(spark, tmp_path):
    for name, text in {"a": "x,y\n1,2\n", "b": "y,x,z\n3,4,5\n", "c": 'z,,z\n6,7,8\n'}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    found = files.read_upload(spark, str(tmp_path), "csv")
    assert found.columns == ["x", "y", "z", "_c1", "z.1"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([(1, 2, None, None, None), (4, 3, 5, None, None), (None, None, 6, 7, 8)], key=repr)


def test_carriage_returns_alone_end_lines_too(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(b'a,b\r1,"x\ry"\r2,z')
    assert sorted(map(tuple, files.read_upload(spark, str(tmp_path / "old.csv")).collect())) == [(1, "x\ry"), (2, "z")]


def test_empty_csv_file_is_an_error(spark, tmp_path):
    (tmp_path / "none.csv").write_text("")
    with pytest.raises(ValueError, match="no header row"):
        files.read_upload(spark, str(tmp_path / "none.csv"))


def test_exported_texts_come_back_exactly(spark, tmp_path):
    table = spark.createDataFrame([(i, cell, None if i % 3 else i / 7) for i, cell in enumerate([*CELLS, None])], "id long, `text, odd` string, half double")
    back = read_exported_csv(spark, export_csv(table, str(tmp_path / "out")), table.schema)
    assert back.schema == table.schema and sorted(back.collect()) == sorted(table.collect())
