"""Hard negatives: the nearest rows of another label within a score window below each positive.

The windows of an anchor overlap, one for each positive. Their upper limits cut the scores into
slots that do not. Each block of rows keeps its best few negatives of every slot, the blocks'
results are combined slot by slot, and then, from the lowest slot up, each slot's negatives followed by the best below
them answer the window that begins there. No row is held for more than one slot, and none of a
window's answers needs a second look at the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.llm.columns import saved
from tabulon.llm.vectors import inner_products, is_finite, matrix, meet, whole, widest

#: Rows in one shard of the table, and anchors that meet a shard at a time.
SHARD, ANCHORS = 4_096, 1_024


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by the smaller id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _same_label(rows, anchors, limits, k):
    """The best ``k`` other rows of each anchor's own label, all in one slot."""
    order = np.argsort(rows[1], kind="stable")
    ids, labels, x = (part[order] for part in rows)
    for label in np.unique(anchors[1]):
        own = slice(np.searchsorted(labels, label), np.searchsorted(labels, label, "right"))
        asking = np.flatnonzero(anchors[1] == label)
        for anchor, scores in zip(anchors[0][asking], inner_products(anchors[2][asking], x[own])):
            other = np.flatnonzero(ids[own] != anchor)
            top = other[_top(scores[other], ids[own][other], k)]
            yield anchor, 0, scores[top], ids[own][top]


def _other_labels(rows, anchors, limits, k):
    """The best ``k`` rows of another label in every slot of each anchor.

    ``limits`` holds the least score of any window of an anchor, then the windows' upper limits from the lowest up.
    """
    ids, labels, x = rows
    for anchor, label, limit, scores in zip(*anchors[:2], limits, inner_products(anchors[2], x)):
        fit = np.flatnonzero((labels != label) & (ids != anchor) & (scores >= limit[0]) & (scores <= limit[-1]))
        slots = np.searchsorted(limit[1:], scores[fit])
        for slot in np.unique(slots):
            at = fit[slots == slot]
            top = at[_top(scores[at], ids[at], k)]
            yield anchor, slot, scores[top], ids[top]


def _search(best, k: int):
    def search(batch, blocks):
        ids, labels, x = (batch.column(name) for name in ("id", "label", "x"))
        for block in blocks:
            width = widest(x, block.column("x"))
            rows, anchors = ((i.to_numpy(), label.to_numpy(), matrix(v, width)) for i, label, v in ((ids, labels, x), (block.column(name) for name in ("id", "label", "x"))))
            found = list(best(rows, anchors, block.column("limits").to_pylist(), k))
            if found:
                sizes = [len(ids_found) for *_, ids_found in found]
                anchor, slot = (np.repeat([f[i] for f in found], sizes) for i in (0, 1))
                yield pa.RecordBatch.from_pydict({"anchor": anchor, "slot": slot, "score": np.concatenate([f[2] for f in found]), "id": np.concatenate([f[3] for f in found])})

    return search


def _best(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], best, k: int) -> DataFrame:
    """What ``best`` finds in all shards: the ``k`` highest scores of each anchor and slot."""
    found = meet(rows.select("id", "label", "x"), anchors, sizes, (SHARD, ANCHORS), _search(best, k), "anchor long, slot long, score long, id long")
    place = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= k).drop("place")


def _percent(score: Column, percent: int) -> Column:
    return score.cast("decimal(21,0)") * F.lit(percent) / F.lit(100)


def mine(
    df: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256,
) -> DataFrame:
    """Up to ``negatives`` rows of another label for each anchor and each of its ``positives`` best rows of its own label.

    The score of two rows is the inner product of their vectors, whose components x count as floor(scale * x); beyond 64
    bits it is the smallest or largest such number. Higher scores come first, ties by the smaller key. A negative's
    score lies within ``window``, in per cent of the positive's score, so a positive with a score below 0 has none.

    Anchors are the rows where ``is_anchor`` holds. Rows with a null key, label or vector, or with a null or non-finite component,
    take no part; a component missing at the end counts as 0. Equal rows count as one, and no row is its anchor's
    positive or negative if it has the same key. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    labels = F.col(label).cast("long") if df.schema[label].dataType.typeName() in ("byte", "short", "integer", "long") else F.xxhash64(label)
    usable = is_finite(vector) & F.col(key).isNotNull() & F.col(label).isNotNull()
    rows = df.where(usable).select(F.col(key).cast("long").alias("id"), labels.alias("label"), whole(vector, scale).alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    anchors = rows.where("asks").drop("asks")

    nearest = _best(rows, anchors.withColumn("limits", F.array().cast("array<bigint>")), sizes, _same_label, positives)
    nearest = saved(nearest.groupBy("anchor").agg(F.collect_list(F.struct("score", "id")).alias("positives")))
    least = F.array_min(F.transform("positives", lambda p: F.ceil(_percent(p["score"], window[0])).cast("long")))
    upper = F.array_sort(F.array_distinct(F.transform("positives", lambda p: F.floor(_percent(p["score"], window[1])).cast("long"))))
    windows = nearest.select("anchor", "positives", upper.alias("upper"), F.concat(F.array(least), upper).alias("limits"))

    asking = anchors.join(windows.select(F.col("anchor").alias("id"), "limits"), "id")
    slots = _best(rows, asking, sizes, _other_labels, negatives).groupBy("anchor").agg(F.collect_list(F.struct("slot", "score", "id")).alias("found"))

    kind = "array<struct<slot: bigint, score: bigint, id: bigint>>"
    by_slot = F.transform("upper", lambda _, i: F.array_sort(F.filter("found", lambda f: f["slot"] == i), lambda a, b: F.when((a["score"] > b["score"]) | ((a["score"] == b["score"]) & (a["id"] < b["id"])), -1).otherwise(1)))
    below = lambda merged: F.coalesce(F.try_element_at(merged, F.lit(-1)), F.array().cast(kind))
    merged = F.aggregate(by_slot, F.array().cast(f"array<{kind}>"), lambda merged, own: F.concat(merged, F.array(F.slice(F.concat(own, below(merged)), 1, negatives))))
    answers = windows.join(slots, "anchor").withColumn("merged", merged).select("anchor", "upper", "merged", F.explode("positives").alias("positive"))
    answer = F.element_at("merged", F.array_position("upper", F.floor(_percent(F.col("positive.score"), window[1])).cast("long")).cast("int"))
    inside = F.filter(answer, lambda f: f["score"] >= _percent(F.col("positive.score"), window[0]))
    return answers.select("anchor", "positive", F.posexplode(inside).alias("place", "negative")).select(
        F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"), (F.col("place") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"), F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score"),
    )
