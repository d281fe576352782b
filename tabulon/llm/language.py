"""Language identification by prediction by partial matching (PPM) over bytes.

Every language has a tree of byte contexts of up to ``order`` bytes with the counts of the
bytes that followed. A text's code length under a language is the sum, over its bytes, of
the bits an arithmetic coder driven by that tree would spend: a byte seen after the longest
context costs ``log2((total + kinds) / count)``; otherwise the coder pays the escape
``log2((total + kinds) / kinds)`` and tries the next shorter context, down to eight bits for a
byte that no context holds. The counts are frozen after fitting, so the trees of all
languages share one union tree with a table of code lengths, and a text is scored with
array look-ups only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.columns import free_name, text_bytes

#: Code lengths are whole multiples of 1 / UNIT bit, so that sums are exact.
UNIT = 1 << 12
#: Bytes scored at a time; a longer text is scored in several windows.
WINDOW = 1 << 19


@dataclass
class ContextTrees:
    """The union of all languages' context trees, as arrays.

    Node 0 of each level stands for "not in the tree". ``children[k]`` maps a node of
    level k and a symbol to the node of level k + 1; ``cost[k]`` and ``escape[k]`` hold a node's
    code lengths per language: of its last byte after its other bytes, and of leaving it as a
    context.
    """

    languages: list[str]
    symbols: np.ndarray
    children: list[np.ndarray]
    cost: list[np.ndarray]
    escape: list[np.ndarray]
    label_bits: np.ndarray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Code length in units of each text (row) under each language (column)."""
        data, offsets = text_bytes(texts)
        out = np.zeros((len(texts), len(self.languages)), np.int64)
        depth = len(self.children)
        starts = np.zeros(len(data) + 1, bool)
        starts[offsets] = True
        for low in range(0, len(data), WINDOW):
            high, back = min(low + WINDOW, len(data)), max(0, low - depth)
            costs = self._costs(self.symbols[data[back:high]], starts[back:high])[low - back :]
            first = np.searchsorted(offsets, low, "right") - 1
            last = np.searchsorted(offsets, high, "left")
            rows = np.arange(first, last)
            rows = rows[np.minimum(offsets[rows + 1], high) > np.maximum(offsets[rows], low)]
            out[rows] += np.add.reduceat(costs, np.maximum(offsets[rows], low) - low, axis=0, dtype=np.int64)
        return out

    def _costs(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        width = int(self.symbols.max()) + 1
        context = np.ones(len(symbols), np.int32)
        contexts, nodes = [], []
        for table in self.children:
            contexts.append(context)
            node = table[context * width + symbols]
            nodes.append(node)
            context = np.empty_like(node)
            context[0] = 0
            context[1:] = node[:-1]
            context[starts] = 0
        costs = self.cost[-1][nodes[-1]]
        rest = np.flatnonzero(nodes[-1] == 0)
        if len(rest):
            total = np.zeros((len(rest), len(self.languages)), np.int32)
            open_ = np.ones(len(rest), bool)
            for k in range(len(self.children) - 1, -1, -1):
                node = nodes[k][rest]
                found = open_ & (node > 0)
                total[found] += self.cost[k][node[found]]
                open_ &= ~found
                total[open_] += self.escape[k][contexts[k][rest[open_]]]
            total[open_] += 8 * UNIT
            costs[rest] = total
        return costs


def _gram_counts(order: int):
    """Counts of all grams of 1 to order + 1 bytes, by language, for each batch of texts."""

    def count(batches):
        for batch in batches:
            texts, langs = batch.column(0), batch.column(1).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                own = texts.filter(pa.array(langs.indices.to_numpy(zero_copy_only=False) == code))
                data, offsets = text_bytes(own)
                begin = np.repeat(offsets[:-1], np.diff(offsets))
                gram = np.zeros(len(data), np.int64)
                for size in range(1, order + 2):
                    gram = (gram << 8) | data if size == 1 else (gram[:-1] << 8) | data[size - 1 :]
                    whole = np.arange(size - 1, size - 1 + len(gram)) - begin[size - 1 :] >= size - 1
                    values, counts = np.unique(gram[whole], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(values), "size": np.full(len(values), size, np.int32), "gram": values, "n": counts})

    return count


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", order: int = 3, sample_chars: int = 4_000_000) -> ContextTrees:
    """Context trees from labelled texts.

    At most about ``sample_chars`` characters of each language are counted, in whole texts
    chosen by a hash of ``key``; the grams of that bounded sample are what reaches the driver.
    Rows with a null text or language are left out. If none is left, no text has a known language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: (r["chars"], r["n"]) for r in rows.groupBy("lang").agg(F.sum(F.length("text")).alias("chars"), F.count("*").alias("n")).collect()}
    sizes = {k: v for k, v in sizes.items() if v[0]}
    if not sizes:
        return ContextTrees([], np.zeros(256, np.int64), [], [], [], np.zeros(0))
    share = F.create_map(*[F.lit(x) for k, (chars, _) in sizes.items() for x in (k, min(1.0, sample_chars / chars))])
    sample = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("text", "lang")
    counts = sample.mapInArrow(_gram_counts(order), "lang string, size int, gram long, n long").groupBy("lang", "size", "gram").agg(F.sum("n").alias("n"))
    return _trees(counts.toPandas(), sizes, order)


def _trees(counts, sizes: dict, order: int) -> ContextTrees:
    languages = sorted(sizes)
    columns = {name: i for i, name in enumerate(languages)}
    grams, tables = [np.zeros(1, np.int64)], [np.zeros((1, len(languages)), np.int64)]
    for size in range(1, order + 2):
        level = counts[counts["size"] == size]
        keys, where = np.unique(level["gram"].to_numpy(np.int64), return_inverse=True)
        table = np.zeros((len(keys), len(languages)), np.int64)
        table[where, level["lang"].map(columns).to_numpy()] = level["n"].to_numpy()
        grams.append(keys)
        tables.append(table)
    symbols = np.zeros(256, np.int64)
    symbols[grams[1]] = np.arange(1, len(grams[1]) + 1)
    width = len(grams[1]) + 1
    units = lambda bits: np.round(bits * UNIT).astype(np.int32)
    children, cost, escape = [], [], []
    for size in range(1, order + 2):
        keys, table, parents = grams[size], tables[size], grams[size - 1]
        parent = np.searchsorted(parents, keys >> 8)
        total, kinds = np.zeros((len(parents), len(languages))), np.zeros((len(parents), len(languages)))
        np.add.at(total, parent, table)
        np.add.at(kinds, parent, table > 0)
        leave = np.log2(np.where(kinds > 0, (total + kinds) / np.maximum(kinds, 1), 1))
        if size == 1:
            shorter = np.full((len(keys), len(languages)), 8.0)
        else:
            shorter = known[np.searchsorted(grams[size - 1], keys & ((1 << 8 * (size - 1)) - 1))]
        with np.errstate(divide="ignore"):
            known = np.where(table > 0, np.log2((total + kinds)[parent] / np.maximum(table, 1)), leave[parent] + shorter)
        child = np.zeros((len(parents) + 1, width), np.int32)
        child[parent + 1, symbols[keys & 255]] = np.arange(1, len(keys) + 1)
        blank = np.zeros((1, len(languages)))
        children.append(child.ravel())
        cost.append(units(np.vstack([blank, known])))
        escape.append(units(np.vstack([blank, leave])))
    n = np.array([sizes[k][1] for k in languages], float)
    return ContextTrees(languages, symbols, children, cost, escape, -np.log2(n / n.sum()))


def identify(df: DataFrame, trees: ContextTrees, text: str = "text", into: str = "language") -> DataFrame:
    """``df`` with a struct column ``into``: ``lang``, ``score`` and ``bits_per_byte``.

    ``lang`` has the shortest code for the language's name (its share of the labelled texts)
    and the whole text; ties go to the first name. ``score`` is that language's posterior
    probability. A text that is null or has no letter gets ``und``, score 0 and a null
    ``bits_per_byte``, like every text if ``trees`` know no language. Long texts are scored whole, in
    stretches. All rows and columns of ``df`` stay; ``into`` must not be one of them.
    """
    none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte"))
    if not trees.languages:
        return df.withColumn(into, none)
    shared = df.sparkSession.sparkContext.broadcast(vars(trees))

    @F.arrow_udf("lang string, score double, bits_per_byte double")
    def score(texts: pa.Array) -> pa.Array:
        model = ContextTrees(**shared.value)
        coded = model.code_lengths(texts) / UNIT
        bits = coded + model.label_bits
        best = bits.argmin(axis=1)
        rows = np.arange(len(best))
        odds = np.exp2(np.maximum(bits[rows, best][:, None] - bits, -1000))
        size = np.maximum(np.diff(text_bytes(texts)[1]), 1)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(model.languages, object)[best], pa.string()), pa.array(1 / odds.sum(axis=1)), pa.array(coded[rows, best] / size)],
            ["lang", "score", "bits_per_byte"],
        )

    letters = free_name(df, "_letters")
    marked = df.withColumn(letters, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))).withColumn(into, score(F.col(text)))
    return marked.withColumn(into, F.when(F.col(letters), F.col(into)).otherwise(none)).drop(letters)
