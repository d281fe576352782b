"""Benchmark decontamination by q-gram filtering and banded alignment.

A passage that repeats a benchmark item of m characters with at most k edits shares at least
m - q + 1 - k q of its q-grams, all near one diagonal (position in the document less position in the
item). So each document's q-grams are looked up among those of the benchmark, hits are counted
in overlapping bands of diagonals, and only bands that reach an item's count are aligned,
within the band. Letter case and the kind of white space do not matter.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of benchmark text that are compared at a time; a larger benchmark takes several turns.
BLOCK_CHARS = 4_000_000
#: Characters of a document that are filtered at a time; longer ones are cut with overlaps.
WINDOW = 1 << 16

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 21
#: Classes of characters that are counted before an alignment.
_KINDS = 128


def characters(text: str) -> np.ndarray:
    """Code points in lower case with every white space as a blank, one for each character."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    points = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((points <= 32) | (points == 0xA0), np.uint32(32), points)


def _grams(points: np.ndarray, q: int) -> np.ndarray:
    size = max(0, len(points) - q + 1)
    out = np.zeros(size, np.uint64)
    for i in range(q):
        out *= _MIX
        out += points[i : i + size]
    return out * _MIX


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, fixed: bool = False) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a stretch of ``text``, and where that stretch ends.

    Only diagonals from ``low`` to ``high`` are searched. The stretch may begin anywhere, or,
    if ``fixed``, only at position 0.
    """
    diagonals = np.arange(low, high + 1)
    padded = np.full(len(item) + high - low + 1, 0xFFFFFFFF, np.uint32)
    first, last = max(low, 0), min(len(text), low + len(padded))
    padded[first - low : last - low] = text[first:last]
    inside = (diagonals >= 0) & (diagonals <= len(text))
    cost = np.where(inside, np.abs(diagonals) if fixed else 0, 1 << 20)
    for j, point in enumerate(item):
        step = cost + (padded[j : j + len(diagonals)] != point)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - diagonals) + diagonals
    ends = diagonals + len(item)
    cost = np.where((ends >= 0) & (ends <= len(text)), cost, 1 << 20)
    best = int(cost.argmin())
    return int(cost[best]), int(ends[best])


class Benchmark:
    """The q-grams of all items, and for each item its edit budget and the hits it needs."""

    def __init__(self, items: list[np.ndarray], q: int, edit_rate: float):
        self.items, self.q = items, q
        sizes = np.array([len(x) for x in items])
        self.budget = np.minimum((edit_rate * sizes).astype(int), np.maximum(sizes - q, 0) // q)
        self.needed = sizes - q + 1 - self.budget * q
        self.width = self.budget + 1
        self.reach = int((sizes + 4 * self.width).max(initial=0)) + q
        self.kinds = [np.bincount(x % _KINDS, minlength=_KINDS) for x in items]
        grams = [_grams(x, q) for x in items]
        flat = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.at = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, int)])[order]
        self.grams, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def leaks(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` of every passage of ``text`` within an item's budget."""
        points, found = characters(text), {}
        for begin in range(0, len(points), WINDOW):
            self._window(points, begin, min(len(points), begin + WINDOW + self.reach), found)
        return [(item, *passage) for item, passages in sorted(found.items()) for passage in passages]

    def _window(self, points: np.ndarray, begin: int, end: int, found: dict) -> None:
        grams = _grams(points[begin:end], self.q)
        hits = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        if len(hits) < self.needed.min(initial=1):
            return
        where = np.minimum(np.searchsorted(self.grams, grams[hits]), len(self.grams) - 1)
        same = self.grams[where] == grams[hits]
        hits, where = hits[same], where[same]
        times = self.count[where]
        posting = np.repeat(self.first[where] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[posting]
        diagonal = np.repeat(hits, times) - self.at[posting] + begin + (1 << 32)
        band = (item << 40) | (diagonal // self.width[item])
        order = np.argsort(band, kind="stable")
        at = self.at[posting[order]]
        bands, first, hits = np.unique(band[order], return_index=True, return_counts=True)
        beside = np.append(np.diff(bands) == 1, False)
        pair = hits + np.where(beside, np.append(hits[1:], 0), 0)
        for i in np.flatnonzero(pair >= self.needed[bands >> 40]):
            which, low = int(bands[i] >> 40), int(bands[i] & ((1 << 40) - 1)) * int(self.width[bands[i] >> 40]) - (1 << 32)
            shared = np.unique(at[first[i] : first[i] + pair[i]])
            if len(shared) >= self.needed[which]:
                self._verify(points, which, low, low + 2 * int(self.width[which]) - 1, found.setdefault(which, []))

    def _verify(self, points: np.ndarray, which: int, low: int, high: int, passages: list) -> None:
        """Adds the passage that begins on these diagonals, if any; ``passages`` are in order."""
        item, budget = self.items[which], int(self.budget[which])
        low, high = low - budget, high + budget
        after = bisect_left(passages, (low,))
        if after < len(passages) and passages[after][0] <= high:
            return
        base = max(0, low)
        near = points[base : high + len(item)]
        # every character of the item that the text has too rarely costs an edit
        have = np.bincount(near % _KINDS, minlength=_KINDS)
        if np.maximum(self.kinds[which] - have, 0).sum() > budget:
            return
        verbatim = near.tobytes().find(item.tobytes())
        if verbatim >= 0 and verbatim % 4 == 0:
            insort(passages, (base + verbatim // 4, base + verbatim // 4 + len(item), 0))
            return
        edits, end = align(item, near, low - base, high - base)
        if edits <= budget:
            _, size = align(item[::-1], near[:end][::-1], -budget, budget, fixed=True)
            insort(passages, (base + end - size, base + end, edits))


def find_leaks(df: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", into: str = "leaks", q: int = 8, edit_rate: float = 0.1) -> DataFrame:
    """``df`` with an array column ``into`` of the benchmark passages in each text.

    Each has ``item``, ``start`` and ``end`` (characters) and ``edits``, at most ``edit_rate`` times the
    item's length. Null and empty texts have none, long ones are searched whole, and equal ones have equal passages. Items that are null or shorter than ``q``
    characters match nothing; repeated items are each reported. ``into`` must not be a column of ``df``.
    """
    kind = benchmark.schema[item_key].dataType.simpleString()
    items = benchmark.select(F.col(item_key).alias("key"), F.trim(F.col(item_text)).alias("text")).where(F.length("text") >= q)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).collect()
        shared = df.sparkSession.sparkContext.broadcast([(r["key"], r["text"]) for r in rows])
        found.append(_finder(shared, f"array<struct<item: {kind}, start: int, end: int, edits: int>>", q, edit_rate)(F.col(text)))
    none = F.array().cast(f"array<struct<item: {kind}, start: int, end: int, edits: int>>")
    return df.withColumn(into, reduce(lambda a, b: F.concat(a, b), found) if found else none)


def _finder(shared, kind: str, q: int, edit_rate: float):
    ready = []

    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Benchmark([characters(t) for _, t in shared.value], q, edit_rate))
        keys = [k for k, _ in shared.value]
        rows = [[{"item": keys[i], "start": a, "end": b, "edits": n} for i, a, b, n in ready[0].leaks(t or "")] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("item", pa.from_numpy_dtype(np.int64) if isinstance(keys[0], int) else pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])))

    return find
