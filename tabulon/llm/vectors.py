"""Whole-number vectors: their components, and exact inner products of blocks of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.session import fresh_folder, read_blocks

#: Sums of whole numbers up to this size are exact in double precision.
EXACT = float(1 << 53)
_LOW, _HIGH = -(1 << 63), (1 << 63) - 1


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole(vector: str, scale: int = 256) -> Column:
    """Components x as floor(scale * x); what a long cannot hold becomes its smallest or largest value."""
    return F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of ``width`` numbers; what is missing at the end counts as 0."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def widest(*lists: pa.Array) -> int:
    return max([1, *(int(np.diff(x.offsets.to_numpy()).max(initial=0)) for x in lists)])


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of each row of ``left`` with each row of ``right``, as whole 64-bit numbers.

    A product beyond 64 bits counts as the smallest or largest of them. Sums that double precision holds
    exactly are taken so. Larger ones are taken modulo 2**64, which is exact wherever the result fits, and the
    sums in double precision tell where it does.
    """
    near = left.astype(float) @ right.T.astype(float)
    bound = np.abs(left.astype(float)).max(initial=0) * np.abs(right.astype(float)).max(initial=0) * left.shape[1]
    if bound < EXACT:
        return near.astype(np.int64)
    exact = (left.view(np.uint64) @ right.view(np.uint64).T).view(np.int64)
    exact[near >= 2.0**63], exact[near <= -(2.0**63)] = _HIGH, _LOW
    slack = bound * left.shape[1] * 2.0**-52
    for i, j in np.argwhere(np.abs(np.abs(near) - 2.0**63) <= slack):
        exact[i, j] = min(max(sum(a * b for a, b in zip(left[i].tolist(), right[j].tolist())), _LOW), _HIGH)
    return exact


def meet(rows: DataFrame, others: DataFrame, counts: tuple[int, int], sizes: tuple[int, int], best, schema: str) -> DataFrame:
    """What ``best`` makes of each shard of ``rows`` and all ``others``, which it gets block by block.

    ``counts`` tells how many rows and others there are, ``sizes`` how many make a shard and a block. Rows are dealt over
    the shards by their ``id``; equal rows count as one, on both sides. The others are written once
    to the shared work folder, where every task reads them, so no row is shuffled or held once for each block that it meets.
    """
    shards, blocks = (max(1, -(-count // size)) for count, size in zip(counts, sizes))
    folder = fresh_folder(others.sparkSession, "met")
    others.distinct().repartition(blocks).write.parquet(folder)

    def run(batches):
        for batch in batches:
            if len(batch):
                yield from best(batch, read_blocks(folder, sizes[1]))

    return rows.repartition(shards, "id").distinct().mapInArrow(run, schema)
