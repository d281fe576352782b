"""Exact nearest vectors by inner product, from an index ordered by impact.

Components are whole numbers. A dimension's impact is how much the vectors of a shard add there to
the scores. Dimensions are processed by falling impact, a few at a time and for a block of queries at once. The
lengths of what is left of a query and of a vector bound what the dimensions still to come can add; once that
proves that only few vectors can be among the best ``k``, those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.llm.vectors import EXACT, inner_products, is_finite, matrix, meet, whole, widest

#: Vectors in one shard of the index, and queries that meet a shard at a time.
SHARD, QUERIES = 4_096, 512
#: Dimensions processed between two looks at the bounds, and pairs scored exactly at a time.
STEP, PAIRS = 16, 65_536


class ImpactIndex:
    """A shard's vectors by id, with their dimensions in order of falling impact.

    Of equal vectors only the ``k + 1`` with the smallest ids can be among the best ``k`` of a query, which may be one of them.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.lexsort((ids, *vectors.T))
        fresh = np.r_[True, (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)]
        place = np.arange(len(ids))
        kept = np.sort(order[place - np.maximum.accumulate(np.where(fresh, place, 0)) <= k])
        kept = kept[np.argsort(ids[kept], kind="stable")]
        self.ids, self.vectors, self.k = ids[kept], vectors[kept], k
        values = self.vectors.astype(float)
        self.order = np.argsort(-(values**2).sum(axis=0), kind="stable")
        self.values = values[:, self.order]
        self.lengths = self._lengths(self.values).max(axis=0)

    @staticmethod
    def _lengths(values: np.ndarray) -> np.ndarray:
        """The length of each vector from each dimension on."""
        return np.sqrt(np.cumsum(values[:, ::-1] ** 2, axis=1))[:, ::-1]

    def _possible(self, queries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a vector, by their places, among which are the best ``k`` of each query."""
        n, width = self.values.shape
        asked, wanted = queries[:, self.order].astype(float), min(self.k, n)
        lengths = self._lengths(asked)
        rounding = width * 2.0**-50 * lengths[:, 0] * self.lengths[0]
        first, last = np.searchsorted(self.ids, own), np.searchsorted(self.ids, own, "right")
        scores, groups = np.zeros((len(asked), n)), n // max(1, n // max(64, 4 * wanted))
        for begin in range(0, width, STEP):
            end = begin + STEP
            scores += asked[:, begin:end] @ self.values[:, begin:end].T
            for i in np.flatnonzero(first < last):
                scores[i, first[i] : last[i]] = -np.inf
            coming = rounding + (lengths[:, end] * self.lengths[end] if end < width else 0)
            # the best of each of many groups: the k-th of them is no higher than the k-th of all
            best = scores[:, : n // groups * groups].reshape(len(asked), -1, groups).max(axis=1)
            bar = np.partition(best, groups - wanted, axis=1)[:, groups - wanted] - coming
            # scores beyond 64 bits count as equal
            bar = np.where(bar <= -(2.0**63), -np.inf, np.minimum(bar, 2.0**63))
            possible = scores >= (bar - coming)[:, None]
            if np.count_nonzero(possible) <= 4 * wanted * len(asked):
                break
        return np.nonzero(possible)

    def best(self, queries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places of the queries, and ids and scores of the ``k`` best vectors of each but its own; ties go to the smaller id."""
        query, vector = self._possible(queries, own)
        other = self.ids[vector] != own[query]
        query, vector = query[other], vector[other]
        scores = np.zeros(len(query), np.int64)
        if np.abs(queries.astype(float)).max(initial=0) * np.abs(self.values).max(initial=0) * queries.shape[1] < EXACT:
            for i in range(0, len(query), PAIRS):
                at = slice(i, i + PAIRS)
                scores[at] = np.einsum("ij,ij->i", queries[query[at]], self.vectors[vector[at]])
        else:
            for q in np.unique(query):
                at = query == q
                scores[at] = inner_products(queries[q][None], self.vectors[vector[at]])[0]
        order = np.lexsort((self.ids[vector], ~scores, query))
        query, vector, scores = query[order], vector[order], scores[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        return query[top], self.ids[vector[top]], scores[top]


def nearest(df: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row where ``is_query`` holds.

    Components x count as floor(scale * x). Vectors that are null or hold a null or non-finite
    component take no part; a missing component at the end counts as 0. A score beyond 64 bits counts as the largest or
    smallest such number. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id. Rows with equal key and
    vector count as one, which asks if any of them does. Keys are else expected to be unique. Every
    shard of the index meets the queries in blocks and returns its best ``k`` for each.
    """
    rows = df.where(is_finite(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), whole(vector, scale).alias("x"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    found = meet(rows.select("id", "x"), rows.where("asks").select("id", "x"), counts, (SHARD, QUERIES), _search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(k: int):
    def search(batch, blocks):
        ids, x, index = batch.column("id").to_numpy(), batch.column("x"), None
        for block in blocks:
            asked, width = block.column("id").to_numpy(), widest(x, block.column("x"))
            if index is None or index.vectors.shape[1] != width:
                index = ImpactIndex(ids, matrix(x, width), k)
            query, found, scores = index.best(matrix(block.column("x"), width), asked)
            yield pa.RecordBatch.from_pydict({"query_id": asked[query], "vec_id": found, "score": scores})

    return search
