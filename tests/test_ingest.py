import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tabulon.sources import uploads
from tests import plain_ingest as ref
from tests.conftest import  duck

FOLDERS = ["sf0.001", "sf0.1", "odd"]


def _files(d):
    rows = duck(d).sql("SELECT session_id, file_name, line_no, line FROM file_lines").fetchall()
    return ref.files(rows)


def test_manifest_shuffles_blocks_of_lines(spark):
    """Lines that come twice, lines without a number, negative and very large ones; each line is a row of its own."""
    numbers = {"a": [*range(-70, 5000), 63, 64, 2**62], "b": [None, None, 3], "c": [None], None: [1, 1]}
    rows = [(s, f"{s}.CSV", n, datetime(2026, 1, 1 + i % 9)) for s, ns in numbers.items() for i, n in enumerate(ns)]
    lines = spark.createDataFrame(rows, "session_id string, file_name string, line_no bigint, received_at timestamp")
    found = uploads.manifest(lines)
    assert {r.session_id: (r.n_lines, r.n_repeats) for r in found.collect()} == {s: (len({*ns}), len(ns) - len({*ns})) for s, ns in numbers.items()}
    plan = found._jdf.queryExecution().executedPlan()
    assert max(written_rows(plan)) < 100


def written_rows(plan):
    """The rows that each shuffle of a plan wrote."""
    below = [plan.children().apply(i) for i in range(plan.children().size())]
    if plan.nodeName() == "AdaptiveSparkPlan":
        below = [plan.executedPlan()]
    elif "QueryStage" in plan.nodeName():
        below = [plan.plan()]
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if plan.nodeName() == "Exchange" else []
    return own + [n for child in below for n in written_rows(child)]


def test_header_without_a_record_column_gives_nulls(spark):
    """The two files are made up: one lacks a column, the other has both."""
    rows = [("a" * 32, "a.csv", 0, "age"), ("a" * 32, "a.csv", 1, "41"), ("b" * 32, "b.csv", 0, "area,age"), ("b" * 32, "b.csv", 1, "North,42")]
    lines = spark.createDataFrame(rows, "session_id string, file_name string, line_no bigint, line string")
    found = uploads.parse_csv(lines, schema=[("age", "double"), ("area", "string")])
    assert sorted((r.age, r.area, r.valid) for r in found.collect()) == [(41.0, None, True), (42.0, "North", True)]


def test_lines_without_quotes_are_cut_at_their_commas(spark):
    lines = ["", ",", "a,,b", " a , b,", 'a,"b,c",d', "a\nb,c", None]
    found = spark.createDataFrame([(line,) for line in lines], "line string").select(uploads.csv_fields(F.col("line")).alias("fields"))
    assert [r.fields for r in found.collect()] == [[""], ["", ""], ["a", "", "b"], [" a ", " b", ""], ["a", '"b,c"', "d"], ["a\nb", "c"], None]
