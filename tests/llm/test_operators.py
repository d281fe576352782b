"""Corpus operators against brute-force versions, on small texts made up for these tests."""

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from tabulon.llm import decontaminate, extract, language, ngrams, packing, quality, repeats, simhash, tokens, topk

ODD = [None, "", " \n ", "one", "tie tie tie tie"]


def words(seed, n, vocabulary="alder birch cedar dogwood elm fir ginkgo hazel ivy juniper".split()):
    rng = random.Random(seed)
    return " ".join(rng.choice(vocabulary) + rng.choice("abcdefgh") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = [words(i, 60 + i) for i in range(12)]
    texts = [*ODD, *base, base[0], base[1] + " end", words(99, 5) + " " + base[2][:260] + " " + words(98, 5), "a" * 700]
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def rows(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_repeats_equal_brute_force(docs):
    texts = {k: (t or "").encode() for k, t in rows(docs).items()}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    for r in repeats.cut_repeats(docs).collect():
        text, gone = texts[r.doc_id], set()
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        assert bytes(r.text.text) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (r.text.n_removed, r.text.n_spans) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_only_characters_at_a_cut_go_with_it(spark):
    # made-up texts: a replacement character of their own, and a shared passage that begins and ends inside a character
    passage = words(5, 40)
    texts = [f"odd \ufffd sign \u00e9{passage}\u00e9 end", f"other \ufffd one \u0129{passage}\u00ea start"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.cut_repeated_passages(spark, table.withColumn("n_chars", F.length("text").cast("long")), "")
    assert [(r.text, r.n_chars) for r in kept.orderBy("doc_id").collect()] == [("odd \ufffd sign  end", 15), ("other \ufffd one  start", 18)]


def test_near_duplicates_equal_brute_force(docs):
    def fingerprint(text):
        parts = (text or "").lower().split()
        shingles = [" ".join(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: fingerprint(t) for k, t in rows(docs).items()}
    component = {k: k for k in prints}
    for _ in prints:
        component = {a: min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component) for r in simhash.near_duplicates(docs).collect()}
    assert found == {k: (prints[k], component[k]) for k in prints}


def test_crowded_variants_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 3)
    rng = random.Random(4)
    prints = {rng.getrandbits(62) for _ in range(5)}
    for _ in range(120):
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)))
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()
    group = {p: p for p in prints}

    def spread(pairs):
        label = dict(group)
        for _ in prints:
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    assert all((r.a ^ r.b).bit_count() <= 3 for r in links)
    assert spread([(r.a, r.b) for r in links]) == spread([(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3])


def test_packing_places_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder, texts = packing.WordTokenizer(path), rows(docs)
    placed = packing.pack(docs, path, capacity=64).collect()
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(pieces), sorted(pieces)[1:])) and sum(n for _, n in pieces) <= 64
    for key, text in texts.items():
        assert sum(r.length for r in placed if r.doc_id == key) == len(coder.encode([text or ""])[0]) // 4 + 1


def test_packed_ids_equal_the_plain_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # made-up texts of letters, marks and blanks that tokenizers treat in special ways
    signs, draw = "aZ\u0130\u00df\u1e9e\u00e9E\u03a3\u03c2'\u2019-.,!?09 \n\t\x85\u200b\u3000 \x1c\x00\u4e2d\u304b\ud55c\U0001f642\u0308\u01c5\u02b0_", random.Random(5)
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(3_000)]
    coder = packing.WordTokenizer(path)
    plain = coder.encode(texts)
    assert coder.ids(texts[:1_000]) + coder.ids(texts[1_000:]) == plain
    placed = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, capacity=32).collect()
    ids = [own + (1).to_bytes(4, "little") for own in plain]
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in placed} == {
        (key, at // 128): (at // 4, len(own[at : at + 128]) // 4, zlib.crc32(own[at : at + 128])) for key, own in enumerate(ids) for at in range(0, len(own), 128)
    }


def test_leaks_are_found_with_edits(spark, docs):
    item = "which of these seven trees keeps its needles through a long and cold winter in the north"
    leaked = "before " + item.replace("seven", "sevn").upper() + " after"
    items = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    both = docs.unionByName(spark.createDataFrame([(100, leaked, "")], docs.schema))
    found = decontaminate.find_leaks(both, items).where(F.size("leaks") > 0).collect()
    assert [(r.doc_id, r.leaks[0].item, r.leaks[0].start, r.leaks[0].end, r.leaks[0].edits) for r in found] == [(100, 1, 7, 6 + len(item), 1)]


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": "lorem ipsum dolor sit amet".split(), "bb": "xyzzy quux frob wibble".split()}
    train = spark.createDataFrame([(i, words(i, 30, v), k) for k, v in kinds.items() for i in range(20)], "doc_id long, text string, lang string")
    test = spark.createDataFrame([(k, words(77, 4, v)) for k, v in kinds.items()] + [("und", None), ("und", "12 !")], "want string, text string")
    found = language.identify(test, language.fit(train)).collect()
    assert all(r.language.lang == r.want and 0 <= r.language.score <= 1 for r in found)


def test_quality_of_held_out_texts(spark):
    text = lambda i: words(i, 40).upper() + "!!" if i % 2 else words(i, 40)
    table = lambda numbers: spark.createDataFrame([(text(i), 1 - i % 2) for i in numbers], "text string, label int")
    scored = quality.score(table(range(1000, 1100)), quality.fit(table(range(300)))).collect()
    assert all((r.score >= 0.5) == r.label and 0 <= r.score <= 1 for r in scored)


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.normal(0, 0.2, (300, 8))]
    vectors[7], vectors[8], vectors[9] = None, [float("nan")] * 8, vectors[10]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in enumerate(vectors) if i not in (7, 8)}
    want = {(q, n, i, s) for q in whole if q % 50 == 0 for n, (s, i) in enumerate(sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)}
    assert {tuple(r) for r in topk.nearest(df, F.col("vec_id") % 50 == 0).collect()} == want


def test_repeated_rows_find_different_neighbours(spark):
    vectors = [(i, [i / 16, 1.0]) for i in range(9)]
    once, again = (topk.nearest(spark.createDataFrame(v, "vec_id long, embedding array<double>"), F.col("vec_id") == 8) for v in (vectors, [*vectors, vectors[8], vectors[7]]))
    assert sorted(again.collect()) == sorted(once.collect()) and [r.vec_id for r in again.orderBy("rank").collect()] == [7, 6, 5, 4, 3]


def test_token_counts_follow_the_best_segmentation(docs):
    pieces = {"▁": -3.0, "▁birch": -2.0, "bir": -2.5, "ch": -1.5, "a": -1.0, "el": -1.0, "m": -2.0, "▁elma": -9.0}
    counter = tokens.TokenCounter(pieces)

    def best(text):
        if not text:
            return 0.0, 0
        size = len(text[-1].encode())
        ends = [(best(text[:-1])[0] + counter.rare * size, -best(text[:-1])[1] - size)]
        ends += [(best(text[: -len(p)])[0] + s, -best(text[: -len(p)])[1] - 1) for p, s in pieces.items() if text.endswith(p)]
        top = max(ends, key=lambda e: e[0])
        return top[0], -top[1]

    for r in tokens.count_tokens(docs.limit(8), pieces).collect():
        assert r.n_tokens == sum(best("▁" + w)[1] for w in (r.text or "").split())


def test_backoff_scores_equal_counts(docs):
    texts = {k: (t or "").split() for k, t in rows(docs).items()}
    one, two = Counter(w for t in texts.values() for w in t), Counter(p for t in texts.values() for p in zip(t, t[1:]))
    for r in ngrams.backoff_scores(docs, order=2, min_count=2).collect():
        score = 0.0
        for before, word in zip([None, *texts[r.doc_id]], texts[r.doc_id]):
            seen = two[before, word] > 1
            score += math.log(two[before, word] / one[before]) if seen else math.log(one[word] / one.total()) + (math.log(0.4) if before else 0)
        assert r.log_score == pytest.approx(score) and r.n_words == len(texts[r.doc_id])


def test_every_ngram_counts_in_backoff_scores(docs):
    texts = {k: (t or "").split() for k, t in rows(docs).items()}
    seen = Counter(tuple(t[i : i + n]) for t in texts.values() for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total = sum(len(t) for t in texts.values())
    for r in ngrams.backoff_scores(docs).collect():
        t = texts[r.doc_id]
        grams = [tuple(t[max(0, i - 2) : i + 1]) for i in range(len(t))]
        assert r.log_score == pytest.approx(sum(math.log(seen[g] / (seen[g[:-1]] if g[:-1] else total)) for g in grams))


def test_repeats_hold_one_text_at_a_time():
    packed = pa.array([zstandard.compress(b"a" * 1_000_000)] * 50, pa.binary())
    tracemalloc.start()
    assert sum(len(text) for text in repeats._squeezed(packed)) == 50_000_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000


def test_spans_of_one_passage_are_kept_as_one(spark):
    spans = [[(9, 12), (0, 3), (1, 2), (30, 30), (17, 17)], [], [(0, 0), (6, 6)]]
    table = spark.createDataFrame(list(enumerate(spans)), "row long, spans array<struct<first: int, last: int>>").coalesce(1)
    found = {r.row: [tuple(span) for span in r.spans] for r in table.select("row", repeats._joined(5)("spans").alias("spans")).collect()}
    assert found == {0: [(0, 3), (9, 17), (30, 30)], 1: [], 2: [(0, 0), (6, 6)]}


def test_repeats_filter_and_compress_in_one_python_worker(docs):
    plan = repeats.cut_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 3  # texts without repeats, compressed texts, cut texts


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_backoff_scores_of_short_and_repeated_texts(spark, order):
    texts = ["", "a", "b", "a b", "b a b", "a b a b c", "A b\ta  b c a", None] * 2
    split = [(t or "").lower().split() for t in texts]
    seen = Counter(tuple(t[i : i + n]) for t in split for n in range(1, order + 1) for i in range(len(t) - n + 1))
    total = sum(len(t) for t in split)
    found = ngrams.backoff_scores(spark.createDataFrame([(i % 8, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3), order=order).collect()
    assert len(found) == len(texts)
    for r in found:
        t = split[r.doc_id]
        grams = [tuple(t[max(0, i - order + 1) : i + 1]) for i in range(len(t))]
        assert r.n_words == len(t) and r.log_score == pytest.approx(sum(math.log(seen[g] / (seen[g[:-1]] if g[:-1] else total)) for g in grams))


def test_ngrams_are_shuffled_in_few_bytes_a_word(spark):
    draw = np.random.default_rng(1).zipf(1.3, (400, 500)) % 50_000
    texts = spark.createDataFrame([(i, " ".join(f"w{n}" for n in row)) for i, row in enumerate(draw.tolist())], "row long, text string").coalesce(1)
    packed = ngrams._packed_grams(texts, 3, set(), bits=3)
    size = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in packed.dtypes if kind == "binary")
    assert packed.agg(F.sum(size)).first()[0] < 12 * draw.size


def test_packing_ngrams_takes_little_memory(monkeypatch):
    monkeypatch.setattr(ngrams, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = pa.array([" ".join(map(str, range(i, i + 2_000))) for i in range(0, 110_000, 100)])
    tracemalloc.start()
    assert len(list(ngrams._pack_grams(3, set(), 3)([pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], ["row", "text"])])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200_000_000


def test_article_without_what_surrounds_it():
    page = """<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div><article><h1>Trees &amp; shrubs</h1>
    <p>Elms   grow <b>tall</b>.<p>Firs<br>stay green.<div class="comments"><p>Nice!</p></div></article><aside>More</aside><footer>End</footer>"""
    assert extract.main_text(page) == "Trees & shrubs Elms grow tall. Firs stay green."
    assert extract.main_text("") == extract.main_text("<p></p>") == ""


def test_every_dense_part_of_a_page_stays():
    first, second = [[words(10 * k + i, 25) for i in range(5)] for k in (1, 2)]
    block = lambda tag, texts: f"<{tag}>" + "".join(f"<p>{t}</p>" for t in texts) + f"</{tag}>"
    links = "<ul>" + "<li><a href=/>more</a></li>" * 9 + "</ul>"
    both = " ".join(first + second)
    assert extract.main_text(block("article", first) + links + block("article", second)) == both
    assert extract.main_text(block("article", first) + f"<div>{links}{block('section', second)}</div>") == both
    assert extract.main_text(block("article", [*first, "Short."]) + links) == " ".join(first) + " Short."


def test_layout_around_an_article_is_no_aside():
    text, beside = words(1, 120), '<div class="sidebar"><p>Read more of this.</p></div>'
    for begin, end in (('<div class="content has-sidebar">', "</div>"), ("<form>", "</form>"), ('<form><div id="page-widget">', "</div></form>")):
        assert extract.main_text(f"{begin}<article><p>{text}</p></article>{beside}{end}") == text
        assert extract.main_text(f"{begin}<div><p>{text}</p></div>{beside}{end}") == text
    short = "<article><p>Elms grow tall.</p></article>"
    assert extract.main_text(f'<div class="has-sidebar">{short}</div><div><p>{text}</p></div>').startswith("Elms grow tall.")


def test_a_long_advert_beside_a_short_article_goes():
    assert extract.main_text(f'<div class="ad">{words(1, 50)}</div><article><p>Elms grow tall.</p></article>') == "Elms grow tall."


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeats.cut_repeats(none).count() == simhash.near_duplicates(none).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert ngrams.backoff_scores(none).count() == 0
    assert topk.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
