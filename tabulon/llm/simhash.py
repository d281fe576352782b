"""Near-duplicate documents by SimHash fingerprints and one-wildcard segment variants.

A 64-bit fingerprint takes the majority of each bit over the hashes of a text's word
shingles. Two fingerprints that differ in at most three bits differ in at most one bit in one of
their halves. So every fingerprint is filed under 64 variants: a half with one of its 32
bits left out. Fingerprints with an equal variant are candidates, and only their true
distance counts. A variant that very many fingerprints share is cut again on the half that is
still free, and once more if need be, after which at most 2,048 different fingerprints can
agree; no group is compared whole beyond a fixed size, and a group yields a spanning forest of its
links, never all of its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.columns import free_name, saved
from tabulon.llm.components import connected_components

#: Shingles whose hashes are summed at a time.
BLOCK = 1 << 15
#: Fingerprints with an equal variant that are compared directly; more are cut again.
GROUP = 4096
#: Fingerprints that one task files under their variants.
SPREAD = 16_384


def fingerprint(text: bytes, words: int = 3, seed: int = 42) -> int:
    """The fingerprint of a UTF-8 text, as a signed 64-bit integer.

    A-Z are lower-cased and words are runs of anything but ASCII white space. A text with
    fewer than ``words`` words is one shingle; one without a word has the fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[i : i + BLOCK], ends[i : i + BLOCK])], np.uint64)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprint(df: DataFrame, text: str = "text", into: str = "fingerprint", words: int = 3) -> DataFrame:
    """``df`` with the fingerprint of each text as a long column; a null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or b"", words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return df.withColumn(into, of(F.col(text)))


def _variants(rows: DataFrame, width: int) -> DataFrame:
    """Files fingerprints under each half of their free bits with one bit left out.

    ``rows``: ``fp``, ``key`` (what they agree on so far) and ``low`` (lowest of the ``width`` free
    bits). Returns the same columns; ``low`` is that of the half that stays free.
    """
    half = width // 2
    kept = F.expr(f"shiftrightunsigned(fp, low + side * {half}) & {(1 << half) - 1}L & ~shiftleft(1L, wild)")
    sides = rows.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("wild", F.explode(F.sequence(F.lit(0), F.lit(half - 1))))
    return sides.select("fp", F.xxhash64("key", "low", "side", "wild", kept).alias("key"), (F.col("low") + (1 - F.col("side")) * half).alias("low"))


def _forest(max_bits: int):
    """Links that join the fingerprints of each list as all close pairs together would."""

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def links(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups:
            rest, found = np.array(group.as_py(), np.int64), []
            while len(rest):
                queue, rest = [rest[0]], rest[1:]
                while queue and len(rest):
                    at = queue.pop()
                    near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_bits
                    found += [{"a": int(at), "b": int(x)} for x in rest[near]]
                    queue += list(rest[near])
                    rest = rest[~near]
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return links


def close_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly what all pairs within ``max_bits`` would.

    ``fingerprints`` has distinct values in its column ``fp``.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    # each row becomes 64 below, so the few bytes of all fingerprints are dealt over many tasks first
    tasks = -(-fingerprints.count() // SPREAD) or 1
    rows, found = fingerprints.repartition(tasks, "fp").select("fp", F.lit(0).cast("long").alias("key"), F.lit(0).alias("low")), None
    for width in (64, 32, 16):
        rows = _variants(rows, width)
        groups = saved(rows.groupBy("key").agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1"))
        pairs = groups.where(f"n = 2 AND bit_count(a ^ b) <= {max_bits}").select("a", "b")
        limit = GROUP if width > 16 else 1 << 62
        members = rows.join(groups.where(f"n > 2 AND n <= {limit}").select("key"), "key").groupBy("key").agg(F.collect_list("fp").alias("fps"))
        pairs = pairs.unionByName(members.select(F.explode(_forest(max_bits)("fps")).alias("link")).select("link.*"))
        found = pairs if found is None else found.unionByName(pairs)
        crowded = groups.where(f"n > {limit}").select("key")
        if crowded.isEmpty():
            break
        rows = saved(rows.join(crowded, "key"))
    return found.distinct()


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``df``: ``key``, ``fingerprint`` (long) and ``component``.

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component`` is the smallest key that a row can reach over such links, its own included.
    Empty and null texts have the fingerprint 0 and are linked like any other. A null key
    stays null and names no component.
    """
    prints = saved(with_fingerprint(df.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text", "_fp", words).select("_key", "_fp"))
    first = prints.groupBy(F.col("_fp").alias("fp")).agg(F.min("_key").alias("first"))
    roots = connected_components(close_links(first, max_bits))
    placed = first.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    placed = saved(placed)
    least = placed.groupBy("root").agg(F.min("first").alias("component"))
    by_print = placed.join(least, "root").select(F.col("fp").alias("_fp"), "component")
    return prints.join(by_print, "_fp").select(F.col("_key").alias(key), F.col("_fp").alias("fingerprint"), "component")


def keep_first(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 3) -> DataFrame:
    """``df`` without near-duplicates: of each group the rows with the smallest key stay.

    Rows with the same key go together, and rows with a null key stay.
    """
    own = free_name(df, "_gone")
    gone = near_duplicates(df, key, text, words, max_bits).where(F.col(key) > F.col("component")).select(F.col(key).alias(own))
    return df.join(gone, F.col(key) == F.col(own), "left_anti")
