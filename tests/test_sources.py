"""File readers, dataset versions and CSV export, on inputs the tests write themselves."""

import os
import tempfile
import zipfile

import pyarrow as pa
import pyarrow.feather as feather
import pytest

from tabulon.sources import files
from tabulon.sources.store import DatasetStore, export_csv, read_exported_csv
from tests.conftest import assert_same_rows


def test_infer_and_cast_whole_column_rule(spark):
    rows = [("1", "1.5", "true", "12k", "NA"), ("-2", "NA", "FALSE", "7", ""), (None, "3", "True", "x", "N/A")]
    d = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    out = files.infer_and_cast(d)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "double", "boolean", "string", "double"]
    assert sorted(r.a for r in out.collect() if r.a is not None) == [-2, 1]


def test_read_upload_rejects_unknown_extension(spark):
    with pytest.raises(ValueError):
        files.read_upload(spark, "/nowhere/table.txt")


def test_feather_folder(spark):
    d = tempfile.mkdtemp(prefix="feather-")
    t1 = pa.table({"id": [1, 2], "v": [1.5, float("nan")], "s": ["a", None]})
    t2 = pa.table({"id": [3], "v": [2.0], "s": ["c, d"]})
    feather.write_feather(t1, os.path.join(d, "a.feather"))
    feather.write_feather(t2, os.path.join(d, "b.feather"))
    got = files.read_upload(spark, d, "feather")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1.5, "a"), (2, None, None), (3, 2.0, "c, d")]


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)


def test_zip_with_one_table(spark):
    d = tempfile.mkdtemp(prefix="zip-")
    _zip(os.path.join(d, "up.zip"), {"data/t.csv": "id,v,s\n1,2.5,x\n2,,\"y, z\"\n", "readme.md": "notes"})
    got = files.read_upload(spark, os.path.join(d, "up.zip"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2.5, "x"), (2, None, "y, z")]


@pytest.mark.parametrize("members", [{"readme.md": "x"}, {"a.csv": "a\n1\n", "b.json": "[]"}])
def test_zip_needs_exactly_one_table(spark, members):
    d = tempfile.mkdtemp(prefix="zip-")
    _zip(os.path.join(d, "up.zip"), members)
    with pytest.raises(ValueError) as err:
        files.read_upload(spark, os.path.join(d, "up.zip"))
    for name in members:
        if name.endswith((".csv", ".json")):
            assert name in str(err.value)


def test_dataset_versions_never_overwrite(spark):
    store = DatasetStore(spark, tempfile.mkdtemp(prefix="store-"))
    v1, p1 = store.save(spark.createDataFrame([(1,), (1,), (2,)], "a bigint"), "t")
    v2, p2 = store.save(store.load("t").dropDuplicates(), "t")
    assert (v1, v2) == (1, 2) and p1 != p2
    assert sorted(r.a for r in store.load("t").collect()) == [1, 2]
    assert sorted(r.a for r in store.load("t", 1).collect()) == [1, 1, 2]
    with pytest.raises(ValueError):
        store.load("absent")


def test_csv_export_roundtrip_keeps_text(spark):
    # made-up text values exercising quoting: commas, quotes, spaces, non-ASCII, empty
    rows = [(1, 'a, "b"', 1.0000000000000002), (2, "  padded  ", None), (3, "东区 Zürich", 3.5), (4, None, -0.0)]
    d = spark.createDataFrame(rows, "id bigint, s string, v double")
    path = export_csv(d, os.path.join(tempfile.mkdtemp(prefix="export-"), "out"))
    back = read_exported_csv(spark, path, d.schema)
    assert_same_rows([tuple(r) for r in back.collect()], rows, digits=17)
    with pytest.raises(Exception):
        export_csv(d, path)


def test_json_array_and_json_lines_files(spark):
    d = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(d, "t.json"), "w", encoding="utf-8") as f:
        f.write('[\n {"id": 1, "v": 2.5, "s": "a"},\n {"id": 2, "v": null, "s": "b, c"}\n]\n')
    with open(os.path.join(d, "t.jsonl"), "w", encoding="utf-8") as f:
        f.write('{"id": 1, "v": 2.5, "s": "a"}\n{"id": 2, "s": "東"}\n')
    arr = files.read_upload(spark, os.path.join(d, "t.json"))
    assert sorted((r.id, r.v, r.s) for r in arr.collect()) == [(1, 2.5, "a"), (2, None, "b, c")]
    lines = files.read_upload(spark, os.path.join(d, "t.jsonl"))
    assert sorted((r.id, r.v, r.s) for r in lines.collect()) == [(1, 2.5, "a"), (2, None, "東")]


def test_session_dataset_id_is_validated(spark):
    from tabulon.sources.store import load_session_dataset

    store = DatasetStore(spark, tempfile.mkdtemp(prefix="store-"))
    with pytest.raises(ValueError):
        load_session_dataset(store, "../../etc")
    with pytest.raises(ValueError):
        load_session_dataset(store, "0" * 32)
    store.save(spark.createDataFrame([(1,)], "a bigint"), "a" * 32)
    assert load_session_dataset(store, "a" * 32).count() == 1


def test_page_with_offset(spark):
    from pyspark.sql import functions as F

    from tabulon.operators.history import top_page

    d = spark.range(0, 250).withColumnRenamed("id", "k")
    page = top_page(d, [F.col("k").desc()], 100, offset=100).collect()
    assert [r.pos for r in page] == list(range(101, 201))
    assert [r.k for r in page] == list(range(149, 49, -1))
