"""Packing token sequences: large-item matching, then best fit, over a histogram of lengths.

Documents become pieces of at most ``capacity`` tokens. Which lengths share a sequence depends
only on how many pieces have each length, so the packing is planned on that histogram, whose
size the capacity bounds, however many documents there are. A plan is a list of runs: "the next
``count`` pieces of this length go to as many sequences, at this offset". Tasks then look up each
piece by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.llm.columns import saved

#: Different parts of words whose token ids a task keeps; it then starts afresh.
CACHE = 400_000
#: Punctuation that, after letters, is tokenized apart from them.
TAIL = '!"#$%&()*+,-./:;<=>?@[]^_`{|}~'
#: A word of letters, with the punctuation after them.
PLAIN_WORD = rf"^(?P<run>\pL+)(?P<tail>[{re.escape(TAIL)}]*)$"
#: Control characters that str.split takes for white space and tokenizers do not.
ODD_SPACES = ("\x1c", "\x1d", "\x1e", "\x1f")

_PIECE = "key {key}, piece int, start long, length long, ids_crc32 long, part int, nth long"


def _picked(flat: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The items ``which`` of those that lie one after another in ``flat``, laid out likewise, and their lengths."""
    own = lengths[which]
    shift = (np.cumsum(lengths) - lengths)[which] - (np.cumsum(own) - own)
    return flat[np.repeat(shift, own) + np.arange(own.sum())], own


class WordTokenizer:
    """Token ids of texts under a tokenizer that parts text at white space, and letters from other characters.

    Texts are cut into words, and the different words into letters and the punctuation after them. Each different
    part is tokenized once, many at a time; the ids of words and texts are then put together as arrays.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[n for piece, n in vocabulary.items() if piece.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.parts, self.flat, self.lengths = pa.array([], pa.string()), np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers, from the tokenizer alone."""
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each has."""
        ids = self.encode(texts)
        return np.frombuffer(b"".join(ids), "<u4"), np.array([len(i) // 4 for i in ids], np.int64)

    def _encode_letters(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        flat, _ = self._encode_flat([" ".join(runs)])
        cuts = np.flatnonzero(self.ends[flat]) + 1
        return (flat, np.diff(cuts, prepend=0)) if len(cuts) == len(runs) else self._encode_flat(runs)

    def _places(self, parts: pa.StringArray) -> np.ndarray:
        """Where each part lies among the known ones; those not yet known are tokenized first."""
        new = parts.filter(pc.is_null(pc.index_in(parts, self.parts))).unique()
        letters = pc.match_substring_regex(new, r"^\pL+$")
        runs, others = new.filter(letters), new.filter(pc.invert(letters))
        found = [self._encode_letters(runs[at : at + 5_000].to_pylist()) for at in range(0, len(runs), 5_000)]
        found.append(self._encode_flat(others.to_pylist()))
        self.parts = pa.concat_arrays([self.parts, runs, others])
        self.flat = np.concatenate([self.flat, *(flat for flat, _ in found)])
        self.lengths = np.concatenate([self.lengths, *(lengths for _, lengths in found)])
        return pc.index_in(parts, self.parts).to_numpy()

    def _words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different words, one after another, and how many each has."""
        if len(self.parts) > CACHE:
            self._forget()
        cut = pc.extract_regex(words, PLAIN_WORD)
        run, tail = pc.struct_field(cut, "run"), pc.struct_field(cut, "tail")
        # letters that a tokenizer may take apart, as their small forms hold marks
        unusual = np.flatnonzero(pc.invert(pc.string_is_ascii(run)).fill_null(False).to_numpy(zero_copy_only=False))
        whole = pc.is_null(cut).to_numpy(zero_copy_only=False).copy()
        whole[[at for at, r in zip(unusual, run.take(pa.array(unusual)).to_pylist()) if not normalize("NFC", r).lower().isalpha()]] = True
        places = self._places(pa.concat_arrays([pc.if_else(pa.array(whole), words, pc.ascii_lower(run)), pc.if_else(pa.array(whole), "", tail)]))
        flat, lengths = _picked(self.flat, self.lengths, places.reshape(2, -1).T.ravel())
        return flat, lengths.reshape(-1, 2).sum(axis=1)

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as ``encode`` gives them."""
        odd = [any(c in text for c in ODD_SPACES) for text in texts]
        words = pc.utf8_split_whitespace(pa.array(["" if o else text for o, text in zip(odd, texts)], pa.string()))
        coded = words.flatten().dictionary_encode()
        flat, lengths = _picked(*self._words(coded.dictionary), coded.indices.to_numpy())
        ends = np.concatenate([[0], np.cumsum(lengths)])[words.offsets.to_numpy()]
        return [self.encode([text])[0] if o else flat[a:b].tobytes() for o, text, a, b in zip(odd, texts, ends, ends[1:])]


def _cut(path: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches):
        coder = WordTokenizer(path)
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                keys, texts, out = rows.column(0), [t or "" for t in rows.column(1).to_pylist()], []
                for row, ids in enumerate(coder.ids(texts)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        length = len(own) // 4
                        out.append((row, piece, start // 4, length, zlib.crc32(own), part, seen[length]))
                        seen[length] += 1
                columns = list(zip(*out))
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(columns[0])), *(pa.array(c, t) for c, t in zip(columns[1:], types))], ["key", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return pieces


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first piece, count, first sequence, offset)`` that place every piece.

    Pieces above a third of the capacity fit at most twice into a sequence: taken from the
    longest down, each is matched with the longest other one that fits beside it. Shorter pieces,
    also from the longest down, then go where the least room is left, and open a sequence only if they fit nowhere.
    """
    left, used, runs, opened = dict(histogram), defaultdict(int), [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, count)
    free: list[int] = []

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append((length, used[length], count, sequence, offset))
        used[length] += count
        left[length] -= count

    def keep(size: int, sequence: int, count: int) -> None:
        if size and count:
            if not room[size]:
                insort(free, size)
            room[size].append((sequence, count))

    large = sorted(n for n in left if 3 * n > capacity and left[n])
    while large:
        longest = large[-1]
        fits = bisect_left(large, capacity - longest + 1) - 1
        other = large[fits] if fits >= 0 else None
        if other == longest and left[longest] == 1:
            other = large[fits - 1] if fits else None
        count = left[longest] if other is None else left[longest] // 2 if other == longest else min(left[longest], left[other])
        put(longest, count, opened, 0)
        if other is not None:
            put(other, count, opened, longest)
        keep(capacity - longest - (other or 0), opened, count)
        opened += count
        large = [n for n in large if left[n]]
    for length in sorted((n for n in left if left[n]), reverse=True):
        while left[length]:
            at = bisect_left(free, length)
            if at == len(free):
                each = capacity // length
                whole = max(1, left[length] // each)
                keep(capacity, opened, whole)
                opened += whole
                continue
            size = free[at]
            sequence, count = room[size].pop()
            if not room[size]:
                free.pop(at)
            each = min(size // length, max(1, left[length] // count))
            taken = min(count, left[length])
            for k in range(each):
                put(length, taken, sequence, capacity - size + k * length)
            keep(size - each * length, sequence, taken)
            keep(size, sequence + taken, count - taken)
    return runs


def pack(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Places all documents' tokens in as few sequences of ``capacity`` tokens as it can.

    ``tokenizer`` is the path of a tokenizer file, the same on every executor. A document is its ids
    and ``end_id``; only one longer than a sequence is cut. Null texts are empty, and a repeated row
    is packed each time. Returns a row per piece: ``key``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    pieces = saved(rows.mapInArrow(_cut(tokenizer, capacity, end_id), _PIECE.format(key=kind)))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = counts.select("length", "part", before.alias("before"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = np.array(sorted(plan(histogram, capacity)), np.int64).reshape(-1, 5)
    shared = df.sparkSession.sparkContext.broadcast(runs)

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        runs, length, nth = shared.value, length.to_numpy(zero_copy_only=False), nth.to_numpy(zero_copy_only=False)
        big = 1 << 48
        at = np.searchsorted(runs[:, 0] * big + runs[:, 1], length * big + nth, "right") - 1
        return pa.StructArray.from_arrays([pa.array(runs[at, 3] + nth - runs[at, 1]), pa.array(runs[at, 4])], ["sequence_id", "offset"])

    placed = pieces.join(first, ["length", "part"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
