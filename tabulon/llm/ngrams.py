"""Stupid-backoff language-model scores, computed with joins.

A word costs log(count(context word) / count(context)) for the longest context with which it was seen
often enough, and log(backoff) for each word of context given up on the way. For a document the sum
splits into one term per n-gram: every word's unigram term, plus, for each longer n-gram in the
count tables, what it gains over its own shorter ending. So each table is joined once, by the
hash of the n-gram, to the documents' exploded n-grams, and the gains are summed per document.

When every n-gram counts, no word of the corpus needs to back off, and only the longest n-grams and their
contexts matter. Each is then shuffled once, by its context and together with the documents that hold it, so that
counts and gains arise in one place. Tasks sort and pack the n-grams of many documents for that: about 9 bytes a word.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.columns import free_name

#: Words whose n-grams are packed together, and words for each bucket of contexts and each task that scores them.
CHUNK_WORDS, BUCKET_WORDS, TASK_WORDS = 1 << 20, 1 << 20, 1 << 25
#: Texts whose sums a task holds before it passes them on.
HELD_SUMS = 1 << 23
#: What may stand in place of the word after a context: the text's end (or any word), or a mark that a text begins with this context.
_ANY, _FIRST = 0, 1
_PACKED = "bucket long, chunk long, n_docs long, keys binary, contexts binary, kinds binary, words binary, times binary, docs binary"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _grams(words: str, size: int):
    """Each n-gram's hash, with those of its context (all but the last word) and its ending (all but the first)."""
    name = lambda first, n: f"xxhash64(slice({words}, {first}, {n}))"
    if size == 1:
        return F.expr(f"transform({words}, w -> struct(xxhash64(array(w)) AS gram, 0L AS context, 0L AS ending))")
    at = f"transform(sequence(1, size({words}) - {size - 1}), i -> struct({name('i', size)} AS gram, {name('i', size - 1)} AS context, {name('i + 1', size - 1)} AS ending))"
    return F.expr(f"CASE WHEN size({words}) >= {size} THEN {at} END")


def _mixed(grams: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of n-grams, each made longer by a word."""
    grams = (grams ^ (grams >> np.uint64(32))) * _MIX
    return (grams ^ (grams >> np.uint64(29))) * _MIX + words


def _pack(values: np.ndarray) -> bytes:
    """Numbers byte by byte, all first bytes before all second ones, so that leading zeros take no room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and each text's number of words."""
    split = [text.split() for text in texts.cast(pa.binary()).to_pylist()]
    words = pa.array([word for text in split for word in text], pa.binary()).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words.dictionary.to_pylist()], np.uint64)
    return hashes[words.indices.to_numpy()], np.array([len(text) for text in split], np.int32)


def _entries(words: np.ndarray, sizes: np.ndarray, order: int, short: set[int]):
    """Contexts, what follows them, and the text (by its place) that is to gain by it, as three arrays."""
    docs = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    left = np.cumsum(sizes, dtype=np.int32)[docs]
    left -= np.arange(len(words), dtype=np.int32)
    first = left == sizes[docs]
    longest = max(order - 1, 1)
    grams, found = words, []
    for size in range(1, longest + 1):
        if size > 1:
            grams = _mixed(grams[:-1], words[size - 1 :])
        there = left[: len(grams)] >= size
        if size == longest and order > 1:
            follows = np.full(len(grams), _ANY, np.uint64)
            after = follows[: max(len(words) - size, 0)]
            np.maximum(words[size:] >> np.uint64(24), np.uint64(_FIRST + 1), out=after)
            follows[left[: len(grams)] <= size] = _ANY
            begins = there & first[: len(grams)]
        elif size == longest or size in short:
            follows = np.full(len(grams), _ANY, np.uint64)
            begins = there if order == 1 else first[: len(grams)] & (left[: len(grams)] == size)
        else:
            continue
        found.append((grams[there], follows[there], np.where(follows == _ANY, 0, docs[: len(grams)])[there]))
        found.append((grams[begins], np.full(begins.sum(), _FIRST, np.uint64), docs[: len(grams)][begins]))
    return [np.concatenate(column) for column in zip(*found)]


def _runs(changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin, given where a value differs from the one before, and their lengths."""
    starts = np.flatnonzero(np.append(True, changes))
    return starts, np.diff(np.append(starts, len(changes) + 1))


def _pack_grams(order: int, short: set[int], bits: int):
    """Packs the n-grams of about CHUNK_WORDS words at a time, one row for each of 2 ** ``bits`` buckets of contexts."""

    def packed(chunk, keys, words, sizes):
        keys = np.concatenate(keys)
        contexts, follows, docs = _entries(np.concatenate(words), np.concatenate(sizes), order, short)
        if not len(contexts):
            return
        at = np.lexsort((follows, contexts))
        contexts, follows, docs = contexts[at], follows[at], docs[at]
        del at
        new = contexts[1:] != contexts[:-1]
        grams, times = _runs(new | (follows[1:] != follows[:-1]))
        contexts, follows = contexts[grams], follows[grams]
        heads, kinds = _runs(contexts[1:] != contexts[:-1])
        contexts = contexts[heads]
        buckets = contexts >> np.uint64(64 - bits)
        starts, lengths = _runs(buckets[1:] != buckets[:-1])
        heads, grams = np.append(heads, len(follows)), np.append(grams, len(docs))
        rows = []
        for n, (a, b) in enumerate(zip(starts.tolist(), (starts + lengths).tolist())):
            c, d = heads[a], heads[b]
            rows.append({
                "bucket": int(buckets[a]), "chunk": chunk, "n_docs": len(keys), "keys": _pack(keys) if n == 0 else None,
                "contexts": _pack(np.diff(contexts[a:b], prepend=np.uint64(0))), "kinds": _pack(kinds[a:b]),
                "words": _pack(follows[c:d]), "times": _pack(times[c:d]), "docs": _pack(docs[grams[c] : grams[d]]),
            })
        kinds_of = {"bucket": pa.int64(), "chunk": pa.int64(), "n_docs": pa.int64()}
        yield pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds_of.get(name, pa.binary())) for name in rows[0]]))

    def pack(batches):
        keys, words, sizes, held = [], [], [], 0
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                hashes, counts = _word_hashes(part.column(1))
                keys.append(part.column(0).to_numpy())
                words.append(hashes)
                sizes.append(counts)
                held += len(hashes)
                if held >= CHUNK_WORDS:
                    yield from packed(chunk, keys, words, sizes)
                    keys, words, sizes, held, chunk = [], [], [], 0, chunk + 1
        if held:
            yield from packed(chunk, keys, words, sizes)

    return pack


class _Counts:
    """Counts by 64-bit key; equal keys are added up whenever many have come together."""

    def __init__(self):
        self.keys, self.counts, self.held, self.merged = [], [], 0, 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        self.held += len(keys)
        if self.held > 2 * self.merged + BUCKET_WORDS:
            self.merge()

    def merge(self) -> None:
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        at = np.argsort(keys)
        keys = keys[at]
        starts, _ = _runs(keys[1:] != keys[:-1])
        self.keys, self.counts = [keys[starts]], [np.add.reduceat(counts[at], starts)]
        self.held = self.merged = len(starts)

    def logs(self, keys: np.ndarray) -> np.ndarray:
        return np.log(self.counts[0][np.searchsorted(self.keys[0], keys)])


def _bucket_gains(rows: list):
    """What the texts of each chunk gain by the n-grams of one bucket."""
    grams, contexts = _Counts(), _Counts()

    def read(row):
        heads = np.repeat(np.cumsum(_unpack(row.contexts, np.uint64)), _unpack(row.kinds, np.int64))
        words, times = _unpack(row.words, np.uint64), _unpack(row.times, np.int64)
        return heads, words, times, _mixed(heads, words)

    for row in rows:
        heads, words, times, names = read(row)
        counted = np.where(words == _FIRST, 0, times)
        starts, _ = _runs(heads[1:] != heads[:-1])
        contexts.add(heads[starts], np.add.reduceat(counted, starts))
        grams.add(names, counted)
    grams.merge()
    contexts.merge()
    for row in rows:
        heads, words, times, names = read(row)
        before = contexts.logs(heads)
        gains = np.where(words == _FIRST, before, 0.0)
        longer = words > _FIRST
        gains[longer] = grams.logs(names[longer]) - before[longer]
        yield row.chunk, np.bincount(_unpack(row.docs, np.int32), np.repeat(gains, times), row.n_docs)


def _score_buckets(rows):
    """The gains of each chunk's texts, summed over a task's buckets, which come one after the other."""
    sums, held = {}, 0
    for _, bucket in itertools.groupby(rows, lambda row: row.bucket):
        bucket = list(bucket)
        yield from ((row.chunk, bytes(row.keys), None) for row in bucket if row.keys is not None)
        for chunk, gains in _bucket_gains(bucket):
            if chunk in sums:
                sums[chunk] += gains
            else:
                sums[chunk] = gains
                held += len(gains)
        if held > HELD_SUMS:
            yield from ((chunk, None, _pack(gains)) for chunk, gains in sums.items())
            sums, held = {}, 0
    yield from ((chunk, None, _pack(gains)) for chunk, gains in sums.items())


def _add_up(parts: pa.Table) -> pa.Table:
    """The keys and whole gains of one chunk's texts."""
    keys = next(_unpack(packed, np.int64) for packed in parts["keys"].to_pylist() if packed is not None)
    gains = np.zeros(len(keys))
    for packed in parts["gains"].to_pylist():
        if packed is not None:
            gains += _unpack(packed, np.float64)
    return pa.table({"row": keys, "gain": gains})


def _packed_grams(texts: DataFrame, order: int, short: set[int], bits: int) -> DataFrame:
    """All n-grams of ``texts`` (a key and a lower-cased text), sorted and packed by bucket."""
    return texts.mapInArrow(_pack_grams(order, short, bits), _PACKED)


def _scores_by_context(rows: DataFrame, row: str, text: str, n_words, order: int) -> tuple[DataFrame, float]:
    """When every n-gram counts: each row key's ``gain`` over the log of all words, and that log.

    The words' terms cancel but for the counts of the longest n-grams, of their contexts and of how a text begins.
    """
    total, short = rows.agg(F.sum(n_words), F.collect_set(F.when((n_words > 0) & (n_words < order - 1), n_words))).first()
    total = total or 1
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, total // TASK_WORDS)
    bits = max(total // BUCKET_WORDS, 8 * tasks).bit_length()
    texts = rows.select(row, F.lower(F.coalesce(text, F.lit(""))).alias("text"))
    packed = _packed_grams(texts, order, set(short), bits).repartition(tasks, "bucket").sortWithinPartitions("bucket")
    parts = packed.rdd.mapPartitions(_score_buckets).toDF("chunk long, keys binary, gains binary")
    sums = parts.groupBy("chunk").applyInArrow(_add_up, "row long, gain double")
    return sums.groupBy(F.col("row").alias(row)).agg(F.first("gain").alias("gain")), math.log(total)


def backoff_scores(df: DataFrame, text: str = "text", order: int = 3, min_count: int = 1, backoff: float = 0.4) -> DataFrame:
    """``df`` with ``n_words`` and ``log_score``, the sum of the words' log scores.

    Words are lower-cased and parted by white space. Counts cover all rows and every n-gram of up to
    ``order`` words; a ``min_count`` above 1 treats rarer n-grams of two or more words as unseen. A text without words, or a null one, has the score 0.
    ``df`` must have neither column.
    """
    row, words, mean, lost = (free_name(df, name) for name in ("_row", "_words", "_mean", "_given_up"))
    rows = df.withColumn(row, F.xxhash64(*[F.col(c) for c, kind in df.dtypes if not kind.startswith("map")]))
    rows = rows.withColumn(words, F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != ""))
    n = F.size(words)
    if min_count <= 1:
        scores, log_total = _scores_by_context(rows, row, text, n, order)
        counted = rows.select(*df.columns, row, n.alias("n_words"))
        begun = F.col("n_words") if order == 1 else F.least("n_words", F.lit(1))
        total = F.coalesce(F.col(mean) - begun * log_total, F.lit(0.0))
        return counted.join(scores.withColumnRenamed("gain", mean), row, "left").select(*df.columns, "n_words", total.alias("log_score"))
    gains, shorter, seen = None, None, None
    for size in range(1, order + 1):
        grams = rows.select(F.col(row).alias("row"), F.explode(_grams(words, size)).alias("g")).select("row", "g.*")
        counts = grams.groupBy("gram").agg(F.count("*").alias("n"), F.first("context").alias("context"), F.first("ending").alias("ending"))
        if size == 1:
            total = rows.agg(F.sum(F.size(words))).first()[0] or 1
            table = counts.select("gram", "n", (F.log("n") - math.log(total)).alias("value"))
            gain = table.select("gram", F.col("value").alias("gain"))
        else:
            contexts = seen.select(F.col("gram").alias("context"), F.col("n").alias("before"))
            endings = shorter.select(F.col("gram").alias("ending"), F.col("value").alias("less"))
            table = counts.where(F.col("n") >= min_count).join(contexts, "context").join(endings, "ending").withColumn("value", F.log("n") - F.log("before"))
            gain = table.select("gram", (F.col("value") - F.col("less") - math.log(backoff)).alias("gain"))
        part = grams.select("row", "gram").join(gain, "gram").groupBy("row").agg(F.sum("gain").alias("gain"), F.count("*").alias("n"))
        part = part.select("row", "gain", F.when(F.lit(size == 1), F.col("n")).otherwise(0).alias("n"))
        gains = part if gains is None else gains.unionByName(part)
        seen = shorter = table
    scores = gains.groupBy(F.col("row").alias(row)).agg((F.sum("gain") / F.sum("n")).alias(mean))
    given_up = sum((F.greatest(F.size(words) - k, F.lit(0)) for k in range(1, order)), F.lit(0))
    counted = rows.select(*df.columns, row, n.alias("n_words"), given_up.alias(lost))
    total = F.coalesce(F.col(mean) * F.col("n_words"), F.lit(0.0)) + F.col(lost) * math.log(backoff)
    return counted.join(scores, row, "left").select(*df.columns, "n_words", total.alias("log_score"))
