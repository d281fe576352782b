"""Whitening, hard negatives and token files against plain versions, on rows made up for these tests."""

import io
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulon.llm import negatives, token_files, topk, vectors, whitening

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "vec_id long, embedding array<double>, label int, score string, key string, x int"


@pytest.fixture(scope="module")
def embeddings(spark):
    """Three hundred vectors around four centres, with odd, equal, short and repeated ones."""
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 4, 300)
    found = (rng.normal(0, 1, (4, 6))[labels] + rng.normal(0, 0.6, (300, 6))).tolist()
    found[3], found[4], found[5], found[6] = None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6
    for i in range(20, 60):
        found[i] = found[20]
    found[8] = found[8][:4]
    rows = [(i, v, None if i == 9 else int(k), "s", "k", 1) for i, (v, k) in enumerate(zip(found, labels))]
    return spark.createDataFrame([*rows, rows[50], rows[51]], SCHEMA)


def whole(embeddings):
    fit = [r for r in embeddings.collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    return [(r.vec_id, r.label, [int(np.floor(256 * x)) for x in r.embedding] + [0] * (6 - len(r.embedding))) for r in fit]


def test_whitening_equals_numpy(embeddings, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 60)
    rows = sorted(whole(embeddings))
    x = np.array([v for *_, v in rows])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = np.abs((x - sums / n) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3]))
    found = whitening.whiten(embeddings, components=3).orderBy("component", "vec_id").collect()
    assert [(r.component, r.vec_id) for r in found] == [(c, i) for c in (1, 2, 3) for i, *_ in rows]
    assert np.allclose(np.abs([r.whitened for r in found]).reshape(3, -1).T, want, atol=1e-9)
    assert [int(r.deviation) for r in found[: len(rows)]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in found[:: len(rows)]], values[::-1][:3] / values.sum())
    assert found[0].n == n and found[0].identity_error < 1e-9


def test_whitening_makes_its_blocks_once(embeddings, monkeypatch):
    multiply, kept = whitening._product, []

    def product(left, right, runs=1):
        kept.append([m._java_matrix_wrapper._java_model.blocks().getStorageLevel().useDisk() for m in (left, right)])
        return multiply(left, right, runs)

    monkeypatch.setattr(whitening, "_product", product)
    assert whitening.whiten(embeddings, components=3).count()
    assert kept == [[False, True], [True, False]]  # a transposed matrix reads the blocks that are kept
    left = embeddings.sparkSession.sparkContext._jsc.getPersistentRDDs().values()
    assert not any(rdd.getStorageLevel().useDisk() for rdd in left)


def test_whitening_without_variance(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whitening.whiten(table([])).count() == whitening.whiten(table([(1, None)])).count() == whitening.whiten(table([(1, [])])).count() == 0
    assert whitening.whiten(table([(1, [0.5, 1.0]), (2, [0.5, 1.0])])).count() == 0
    line = whitening.whiten(table([(1, [0.0, 1.0]), (2, [1.0, 1.0]), (None, [1.0, 1.0])])).collect()
    assert sorted((str(r.vec_id), r.component, abs(round(r.whitened, 9)), r.deviation) for r in line) == [("1", 1, 1, 65536), ("2", 1, 1, 65536), ("None", 1, 1, 65536)]


def test_huge_components_keep_exact_deviations(spark):
    table = spark.createDataFrame([(1, [1e8, 0.0]), (2, [0.0, 1.0]), (3, [1e300, 0.0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.deviation for r in whitening.whiten(table, components=1).collect()}
    x = {1: [25_600_000_000, 0], 2: [0, 256], 3: [2**63 - 1, 0]}
    sums = [sum(v[j] for v in x.values()) for j in (0, 1)]
    exact = {i: sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for i, v in x.items()}
    assert {i: None if d is None else int(d) for i, d in found.items()} == {i: e if e < 10**38 else None for i, e in exact.items()}


def mined(rows, k=5, m=3):
    """Hard negatives by looking at every row for every anchor."""
    rows, want = sorted({(i, label, tuple(v)) for i, label, v in rows if label is not None}), set()
    for anchor, own, at in rows:
        if anchor % 10 == 0:
            scored = sorted((-int(np.dot(at, v)), i, label) for i, label, v in rows if i != anchor)
            for p, positive, _ in [s for s in scored if s[2] == own][:k]:
                inside = [s for s in scored if s[2] != own and -50 * p <= -100 * s[0] <= -95 * p][:m]
                want |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    return want


@pytest.mark.parametrize("shard", [32, 4096])
def test_hard_negatives_equal_brute_force(embeddings, monkeypatch, shard):
    monkeypatch.setattr(negatives, "SHARD", shard)
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    want = mined(whole(embeddings))
    assert {tuple(r) for r in negatives.mine(embeddings, F.col("vec_id") % 10 == 0).collect()} == want and len(want) > 100


def test_hard_negatives_of_odd_tables(spark, embeddings):
    assert negatives.mine(embeddings.limit(0), F.lit(True)).count() == 0
    assert negatives.mine(embeddings, F.lit(None).cast("boolean")).count() == 0
    named = embeddings.withColumn("label", F.concat(F.lit("label "), "label"))
    assert {tuple(r) for r in negatives.mine(named, F.col("vec_id") % 10 == 0).collect()} == mined(whole(embeddings))


def test_inner_products_beyond_double_precision():
    left = np.array([[2**40 + 1, -(2**39), 3], [2**62, 2**62, 0], [1, 2, 3]])
    right = np.array([[2**21 + 1, 2**22 - 1, 5], [2**62, 2**62, 1], [2, -2, 2**62], [-(2**62), -5, 0]])
    exact = [[min(max(sum(a * b for a, b in zip(r, s)), -(2**63)), 2**63 - 1) for s in right.tolist()] for r in left.tolist()]
    assert vectors.inner_products(left, right).tolist() == exact


def test_token_files_give_any_token():
    rng = np.random.default_rng(2)
    ids = (rng.integers(0, 1 << 20, 3_000) >> rng.integers(0, 20, 3_000)).astype(np.uint32)
    ids[7] = 2**32 - 1
    held = io.BytesIO()
    token_files.write_file(held, ids, pa.array(["a", None]), np.array([0, 5]))
    file = token_files.TokenFile(held)
    assert [file.token(i) for i in range(len(ids))] == ids.tolist()
    assert all((file.ids(a, b) == ids[a:b]).all() for a, b in np.sort(rng.integers(0, 3_001, (200, 2)), axis=1))
    assert file.documents().to_pydict() == {"key": ["a", None], "start": [0, 5]}
    with pytest.raises(IndexError):
        file.token(len(ids))


@pytest.mark.parametrize("part", [300, 1 << 23])
def test_token_files_hold_every_text(spark, tmp_path, monkeypatch, part):
    monkeypatch.setattr(token_files, "PART", part)
    # made-up texts with odd white space and the text of a special token
    texts = [None, "", " ", "  two  blanks ", "a \n b\tc d", "\x1c x \x1c", "<|endoftext|> a <|endoftext|>b", "don't 's 12 3", "é ü 漢字 " * 40, "word " * 3_000, "a b", "a b"]
    table = spark.createDataFrame([(100 - i, t, "k", 1) for i, t in enumerate(texts)] + [(None, "no key", "k", 1), (95, texts[5], "k", 1)], "doc_id long, text string, key string, start int")
    files = token_files.write_tokens(table, str(tmp_path / "ids"), TOKENIZER, file_tokens=500)
    found = token_files.read_tokens(files).orderBy("start").collect()
    plain, start = token_files.BlankTokenizer(TOKENIZER).tokenizer, 0
    want = sorted(((r.doc_id, r.text or "") for r in table.collect()), key=lambda r: (r[0] is not None, r[0]))
    for (key, text), r in zip(want, found, strict=True):
        ids = plain.encode(text, add_special_tokens=False).ids + [0]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (key, start, len(ids), ids)
        start += len(ids)
    assert (files.count() > 1) == (part == 300)
    assert token_files.read_tokens(token_files.write_tokens(table.limit(0), str(tmp_path / "none"), TOKENIZER)).count() == 0


def test_neighbours_over_many_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD", 90)
    monkeypatch.setattr(topk, "QUERIES", 7)
    rng = np.random.default_rng(8)
    x = rng.integers(-90, 90, (400, 40)) * np.where(np.arange(40) % 5, 1, 9)
    x[30:130] = x[30]
    rows = spark.createDataFrame([(i, (v / 256).tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    want = {(q, n, i, -s) for q in range(0, 400, 10) for n, (s, i) in enumerate(sorted((-int(x[q] @ v), i) for i, v in enumerate(x) if i != q)[:5], 1)}
    assert {tuple(r) for r in topk.nearest(rows, F.col("vec_id") % 10 == 0).collect()} == want


def test_vectors_meet_without_copies_of_them(spark):
    """Rows and queries reach each other through the work folder; no join makes a row for each pair of blocks."""
    rows = spark.createDataFrame([(i, [float(i), 1.0], i % 2) for i in range(60)], "vec_id long, embedding array<double>, label int")
    plan = topk.nearest(rows, F.col("vec_id") % 10 == 0)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "collect_set" not in plan


def test_anchors_meet_rows_without_copies_of_them(spark):
    rows = spark.createDataFrame([(i, i % 2, [i, 1]) for i in range(60)], "id long, label long, x array<long>")
    anchors = rows.where("id % 10 = 0").withColumn("limits", F.array().cast("array<bigint>"))
    best = negatives._best(rows, anchors, (60, 6), negatives._same_label, 5)
    assert "Join" not in best._jdf.queryExecution().optimizedPlan().toString() and best.count() == 30
