"""Datasets of upload sessions: opened by id, cleaned one by one, segmented together."""

import json
import os

import numpy as np
import pytest

from tabulon.operators import cleaning
from tabulon.plans import datasets
from tabulon.sources.store import DatasetStore
from tests import plain_ingest as ref
from tests.conftest import  duck


def _files(folder):
    con = duck(folder)
    both = "SELECT session_id, file_name, line_no, line FROM "
    return ref.files(con.sql(f"{both} file_lines UNION ALL {both} read_parquet('{folder}/array_lines.parquet')").fetchall())


def _datasets(folder):
    """Session id -> (file name, records in file order)."""
    files = _files(folder)
    arrays, rejected = ref.parse_json_arrays(files)
    out = {s: (name, []) for s, (name, _) in files.items() if ref.ext(name) in ("csv", "jsonl", "json") and s not in rejected}
    for session, _, *record in sorted(ref.parse_csv(files)[0] + ref.parse_jsonl(files)[0] + arrays, key=lambda r: r[:2]):
        out[session][1].append(tuple(record))
    return out


def test_unknown_session_is_refused(spark):
    with pytest.raises(ValueError, match="no version"):
        DatasetStore(spark).load_each(spark.createDataFrame([("f" * 32,)], "session_id string"))


def test_clean_each_keeps_groups_apart(spark):
    rows = [("a", 1.0, "x"), ("a", None, "x"), ("a", 3.0, "y"), ("a", 2.0, "x"), ("b", None, "x"), ("c", 9.0, None), ("c", 9.0, None)]
    df = spark.createDataFrame(rows, "g string, v double, t string")
    got = cleaning.clean_each(df, "g", ["v"])
    assert sorted(map(tuple, got.collect()), key=repr) == [("a", 1.0, "x"), ("a", 2.0, "x"), ("a", 3.0, "y"), ("c", 9.0, None)]


# texts made up for the test, most of them broken on purpose
ARRAYS = [
    "[]", "[ ]", "[,]", "[{}]", "[{},]", "[{},{}]", "[{}\n{}]", "[{}] x", "x [{}]", "[{}]]", "[[{}]]", '{"a":[{}]}', "", "[", "]", "[{}",
    '[{"age":1}\n,\n{"age":\n2}\n]', '[{"age":1}}]', '[{"age":1]}', '[{"area":"a]},{\\"[\\\\"},{"age":3}]', "[{}][{}]", "[{}],[{}]", "[1]",
    "[{},1]", "[{}\n,\n,{}]", '[{"age":[1}]]', '[{"a":1} x,{}]', "\n\n[{}]\n\n", "null", ",[{}]", "[]\n1", "1\n[]", '[{"a":"\n"}]',
]


def test_planted_grades(spark, sf_dir):
    sheet = datasets.planted_grade_sheet(spark, sf_dir).toPandas()
    n = duck(sf_dir).sql("SELECT count(*) FROM student_scores").fetchall()[0][0]
    own = sheet.drop_duplicates()
    m = n - n // 51
    assert len(sheet) == n and len(own) == m
    assert sorted(own.student_id) == list(range(2024001, 2024001 + m))
    assert [int(own[c].isna().sum()) for c in ("chinese", "math", "english")] == [m // 50, 3 * m // 100, m // 50]
    assert (own.math == 5).sum() == m // 100 and (own.attendance == 0.2).sum() == m // 100
    whole = own[(own.math != 5) & own.notna().all(axis=1)]
    assert np.allclose(whole.total, whole.chinese + whole.math + whole.english)
    for name, mean, deviation in (("A", 75, 8), ("B", 65, 12), ("C", 70, 10)):
        scores = whole[whole.class_name == name].math
        assert abs(scores.mean() - mean) < 5 * deviation / len(scores) ** 0.5
