"""Corpus operators on broken pages, monotonous texts, huge numbers and tables without labels, all made up."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabulon.llm import decontaminate, extract, language, ngrams, quality, topk


def prose(n: int, seed: int = 0) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, size)) for size in rng.integers(2, 9, n))


def test_comments_go_however_long_they_are():
    post, replies = prose(160), "".join(f"<p>{prose(60, i)}</p>" for i in range(1, 40))
    for body in (f"<div><p>{post}</p></div>", f"<article><p>{post}</p></article>", f'<div class="has-sidebar"><article><p>{post}</p></article></div>'):
        for thread in (f'<section id="comments">{replies}</section>', f'<div id="comments"><article class="comment-body">{replies}</article></div>'):
            assert extract.main_text(body + thread) == post
            assert extract.main_text(f"<form>{body}{thread}</form>") == post


@pytest.mark.parametrize("part", ["<b ", "<b>", "<h1>", "<header>", "</i>", "<p><div>", "<li>", "<!", "<a '", '<a "\''])
def test_broken_pages_take_linear_time(part):
    begun = time.process_time()
    extract.main_text("<p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - begun < 60


def test_rows_of_one_character():
    item = "def area(r):  " + "-" * 60 + prose(12)
    bench = decontaminate.Benchmark([decontaminate.characters(t) for t in (item, "=" * 80)], 8, 0.1)
    begun = time.process_time()
    assert bench.leaks("-" * 1_000_000) == []
    assert bench.leaks("-" * 70_000 + item + "-" * 70_000) == [(0, 70_000, 70_000 + len(item), 0)]
    assert len(bench.leaks("=" * 100_000)) > 100
    assert time.process_time() - begun < 60


def edits(item: str, text: str) -> int:
    """Fewest edits between ``item`` and any stretch of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_leaks_equal_plain_edit_distance():
    rng = np.random.default_rng(1)
    items = [prose(14, i) for i in range(4)]
    bench = decontaminate.Benchmark([decontaminate.characters(t) for t in items], 8, 0.1)
    for seed in range(60):
        which, text = seed % 4, list(items[seed % 4])
        for _ in range(rng.integers(0, 12)):
            text[rng.integers(len(text))] = rng.choice(["", "x", "zz", " "])
        text = prose(5, 100 + seed) + " " + "".join(text) + " " + prose(5, 200 + seed)
        least = edits(items[which], text)
        found = {item: n for item, _, _, n in bench.leaks(text)}
        assert found == ({which: least} if least <= bench.budget[which] else {})


def test_huge_components_are_ranked(spark):
    vectors = {1: [1e8, 1.0], 2: [1e8, -1.0], 3: [1.0, 2.0], 4: [1e17, 0.0], 5: [-1e17, 3.0], 6: [0.5, 0.5]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    x = {i: [int(np.floor(256 * c)) for c in v] for i, v in vectors.items()}
    score = lambda a, b: min(max(sum(p * q for p, q in zip(x[a], x[b])), -(2**63)), 2**63 - 1)
    want = {(a, rank, b, score(a, b)) for a in x for rank, b in enumerate(sorted(set(x) - {a}, key=lambda b: (-score(a, b), b))[:3], 1)}
    assert {tuple(r) for r in topk.nearest(table, F.lit(True), k=3).collect()} == want


def test_tables_without_labels(spark):
    texts = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert {r.language.lang for r in language.identify(texts, language.fit(texts)).collect()} == {"und"}
    model = quality.fit(texts.withColumn("label", F.lit(None).cast("int")))
    assert [r.score for r in quality.score(texts, model).collect()] == [0.5, 0.5]
    assert language.identify(texts.limit(0), language.fit(texts.limit(0))).count() == 0


def test_columns_named_like_those_of_the_operators(spark):
    kinds = {"aa": "lorem ipsum dolor", "bb": "xyzzy quux frob"}
    rows = [(i, f"{t} {i}", k, "own", "own") for i, (k, t) in enumerate(list(kinds.items()) * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _language string, _mean string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {(r._language, r._mean) for r in kept.collect()} == {("own", "own")}
    assert {r._mean for r in ngrams.backoff_scores(docs).collect()} == {"own"}
