"""Removal of long repeated passages, judged byte by byte over the whole corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else. As in
induced suffix sorting, only sampled suffixes are compared across the corpus, and the rest
follows from them:

1. Each window of ``length`` bytes is represented by the suffix that begins at the smallest
   8-gram hash in its first three quarters. Equal windows choose the same place, and neighbouring windows
   mostly share it, so about one suffix in 75 is sampled, with the run of windows it stands for.
2. A sampled suffix is named by its first bytes, those that all of its windows contain. Windows
   under a name that occurs once are unique. Runs under one name that have equal bytes are
   repeated with all their windows.
3. Where runs under one name differ, at the borders of shared passages, the same is done again
   with shorter runs, and then window by window; of equal runs one stands for all.

Spark's sorted, spilling shuffles order the tuples, so no shard has to fit in memory, and a
passage that very many documents share is counted before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tabulon.llm.columns import free_name, saved, text_bytes

#: Bytes of text sampled at a time; only a longer text is cut.
WINDOW = 1 << 20
#: Size of the bitmaps that keep texts without a match out of joins.
FILTER_BITS = 1 << 26
_RUN = "row long, first int, last int, suffix int, name long, run long"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _slices(offsets: np.ndarray):
    """Stretches of whole texts of about a quarter of WINDOW; a text above WINDOW is cut."""
    begin = 0
    for end in offsets[1:].tolist():
        while end - begin > WINDOW:
            yield begin, begin + WINDOW
            begin += WINDOW
        if end - begin > WINDOW // 4:
            yield begin, end
            begin = end
    if begin < offsets[-1]:
        yield begin, int(offsets[-1])


def sampled_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of windows that share a sampled suffix: arrays ``(text, first, last, suffix)``.

    ``first`` and ``last`` are where the run's windows begin, all as positions in ``data``.
    """
    reach = length * 3 // 4
    for begin, end in _slices(offsets):
        part = data[begin : min(len(data), end + length)]
        if len(part) < length:
            continue
        padded = np.concatenate([part, np.zeros(8, np.uint8)])
        gram = np.ndarray((len(part),), "<u8", padded.tobytes(), strides=(1,)) * _MIX
        gram ^= gram >> np.uint64(32)
        least = ((gram * _MIX) & ~np.uint64((1 << 23) - 1)) | np.arange(len(part), dtype=np.uint64)
        covered = 1
        while covered < reach:
            step = min(covered, reach - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        starts = np.arange(begin, min(end, begin + len(part) - length + 1))
        text = np.searchsorted(offsets, starts, "right") - 1
        whole = starts + length <= offsets[text + 1]
        starts, text = starts[whole], text[whole]
        if not len(starts):
            continue
        suffix = (least[starts - begin] & np.uint64((1 << 23) - 1)).astype(np.int64) + begin
        fresh = np.flatnonzero(np.append(True, (np.diff(suffix) != 0) | (np.diff(text) != 0)))
        yield text[fresh], starts[fresh], starts[np.append(fresh[1:], len(starts)) - 1], suffix[fresh]


def _hashes(data: bytes | memoryview, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(data[a:b]) for a, b in zip(begins.tolist(), ends.tolist())], np.uint64).view(np.int64)


def _find_runs(length: int):
    def find(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            raw, keys = memoryview(data), batch.column(0).to_numpy()
            for text, first, last, suffix in sampled_runs(data, offsets, length):
                name = _hashes(raw, suffix, suffix + length - length * 3 // 4 + 1)
                run = _hashes(raw, first, last + length)
                base = offsets[text]
                yield pa.RecordBatch.from_pydict({"row": keys[text], "first": (first - base).astype(np.int32), "last": (last - base).astype(np.int32), "suffix": (suffix - base).astype(np.int32), "name": name, "run": run})

    return find


def _find_blocks(length: int, size: int):
    """Cuts runs into blocks of ``size`` windows at fixed distances from their suffix, named in the same way."""

    def find(batches):
        for batch in batches:
            for row, text, runs in zip(batch["row"], _squeezed(batch["text"]), batch["runs"]):
                row, runs = row.as_py(), runs.as_py()
                first, last, suffix = (np.array([r[k] for r in runs]) for k in ("first", "last", "suffix"))
                near, far = (suffix - last) // size, (suffix - first) // size
                times = far - near + 1
                run = np.repeat(np.arange(len(runs)), times)
                core = suffix[run] - size * (np.repeat(near - np.cumsum(times) + times, times) + np.arange(times.sum()))
                begin, end = np.maximum(first[run], core - size + 1), np.minimum(last[run], core)
                name = _hashes(text, core, core - size + 1 + length)
                same = name if size == 1 else _hashes(text, begin, end + length) + core - begin
                yield pa.RecordBatch.from_pydict({"row": np.full(len(run), row), "first": begin.astype(np.int32), "last": end.astype(np.int32), "suffix": core.astype(np.int32), "name": name, "run": same})

    return find


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """Where repeated windows begin, of ``rows`` (``row``, ``text``): ``row``, ``first``, ``last``."""
    runs = rows.where(F.octet_length("text") >= length).mapInArrow(_find_runs(length), _RUN)
    found = []
    for size in (length // 12, 1, 0):
        names = runs.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
        shared = saved(runs.join(names, "name"))
        classes = saved(shared.groupBy("name", "run").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last", "suffix")).alias("one")))
        found.append(shared.join(classes.where("n > 1").select("name", "run"), ["name", "run"], "left_semi").select("row", "first", "last"))
        if size:
            mixed = classes.groupBy("name").agg(F.count("*").alias("kinds")).where("kinds > 1").select("name")
            wanted = saved(classes.join(mixed, "name").groupBy("one.row").agg(F.collect_list("one").alias("runs")))
            _, squeeze = _may_be_in(wanted)
            texts = rows.select("row", squeeze("row", "text").alias("text")).where("text IS NOT NULL")
            runs = saved(texts.join(wanted, "row").mapInArrow(_find_blocks(length, size), _RUN))
    return reduce(DataFrame.unionByName, found)


def _squeezed(texts: pa.Array) -> Iterator[bytes]:
    """The texts behind compressed ones, one at a time, so that a task never holds a whole batch of them."""
    return (zstandard.decompress(t.as_buffer()) if t.is_valid and t.as_buffer().size else b"" for t in texts)


def _may_be_in(rows: DataFrame):
    """A test for row keys that is true for all of ``rows`` and, while they are few, for hardly any other.

    It is a bitmap of FILTER_BITS bits, whatever the number of rows. With it comes a function of keys and texts that
    compresses the texts that pass, for shuffles, and gives null for the others: a task that filters and compresses
    in one go needs one Python worker, not two.
    """
    bits = rows.select(F.pmod("row", F.lit(FILTER_BITS)).alias("at")).groupBy(F.expr("at div 32").alias("word"))
    words = bits.agg(F.expr("bit_or(shiftleft(1L, int(at % 32)))").alias("bits")).toPandas()
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def found(keys: pa.Array) -> np.ndarray:
        bits = keys.to_numpy(zero_copy_only=False) % FILTER_BITS
        return (shared.value[bits >> 5] >> (bits & 31)) & 1 == 1

    @F.arrow_udf("boolean")
    def test(keys: pa.Array) -> pa.Array:
        return pa.array(found(keys))

    @F.arrow_udf(BinaryType())
    def squeeze(keys: pa.Array, texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=3).compress
        packed = (None if not there else pack(t.as_buffer()) if t.is_valid and t.as_buffer().size else b"" for there, t in zip(found(keys), texts.cast(pa.binary())))
        return pa.array(packed, pa.binary(), size=len(texts))

    # else Spark would compress twice, for a filter on the result and for the result
    return test, squeeze.asNondeterministic()


def _joined(length: int):
    """A function that puts together the spans of a row whose windows overlap or touch, and sorts them."""

    @F.arrow_udf("array<struct<first: int, last: int>>")
    def join(spans: pa.Array) -> pa.Array:
        rows, found = np.repeat(np.arange(len(spans)) << 32, spans.value_lengths().to_numpy()), spans.flatten()
        first, end = (rows + found.field(name).to_numpy() for name in ("first", "last"))
        at = np.argsort(first)
        first, end = first[at], np.maximum.accumulate(end[at] + length)
        begins = np.append(True, first[1:] > end[:-1])[: len(first)]
        first, last = first[begins], end[np.append(begins[1:], True)[: len(end)]] - length
        parts = pa.StructArray.from_arrays([pa.array((x & 0xFFFFFFFF).astype(np.int32)) for x in (first, last)], ["first", "last"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, np.arange(len(spans) + 1) << 32).astype(np.int32)), parts)

    return join


def _whole_characters(text: bytes, begin: int, end: int) -> bytes:
    """``text[begin:end]`` without the bytes of characters that lie partly outside."""
    while begin < end and text[begin] & 0xC0 == 0x80:
        begin += 1
    while end < len(text) and begin < end and text[end] & 0xC0 == 0x80:
        end -= 1
    return text[begin:end]


def cut_repeats(df: DataFrame, text: str = "text", length: int = 200, whole_characters: bool = False) -> DataFrame:
    """``df`` with a struct in place of each text: ``text`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``text`` holds the UTF-8 bytes that stay, in order; a cut may fall inside a character, whose other
    bytes go too with ``whole_characters``, not counted in ``n_removed``. A null text counts as empty. Copies are judged on the input, so every copy of a passage goes,
    the first one too.
    """
    row, found = free_name(df, "_row"), free_name(df, "_spans")
    rows = df.withColumn(row, F.xxhash64(*[F.col(c) for c, kind in df.dtypes if not kind.startswith("map")]))
    spans = repeated_spans(rows.select(F.col(row).alias("row"), F.col(text).alias("text")), length).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    spans = saved(spans.select("row", _joined(length)("spans").alias("spans")))
    touched, squeeze = _may_be_in(spans)
    piece = _whole_characters if whole_characters else lambda text, begin, end: text[begin:end]

    def kept(texts, spans):
        for whole, starts in zip(_squeezed(texts), spans):
            starts = starts.as_py()
            parts, done, n, removed = [], 0, 0, 0
            for span in sorted(starts or [], key=lambda s: s["first"]):
                if span["first"] > done or not n:
                    parts.append(piece(whole, done, span["first"]))
                    n += 1
                end = max(done, span["last"] + length)
                removed += end - max(done, span["first"])
                done = end
            text = b"".join([*parts, piece(whole, done, len(whole))])
            yield {"text": text, "n_bytes": len(whole), "n_removed": removed, "n_spans": n}

    @F.arrow_udf("text binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(kept(texts, spans), pa.struct([("text", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]), size=len(texts))

    bare = F.coalesce(F.col(text), F.lit("")).cast("binary")
    same = F.struct(bare.alias("text"), F.length(bare).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    joined = rows.withColumn(text, squeeze(F.col(row), F.col(text))).where(F.col(text).isNotNull()).join(spans.select(F.col("row").alias(row), F.col("spans").alias(found)), row, "left")
    return rows.where(~touched(F.col(row))).withColumn(text, same).select(df.columns).unionByName(joined.withColumn(text, cut(F.col(text), F.col(found))).select(df.columns))
