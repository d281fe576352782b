"""Files of token ids that give any token without decoding those around it.

Ids are stored as directly addressable codes: each id is split into chunks of eight bits, and
level ``n`` of a file holds the ``n``-th chunk of every id that has one, in order. A bitmap beside
each level tells which of its chunks go on in the next, and a directory counts the bits set
before each run of 512. The place of an id's next chunk is the number of ids before it that go on,
so a lookup reads one byte, one count and at most 64 bytes of bitmap for each level.

A file begins with ``MAGIC``, the length of a JSON header and the header, which names the place of each
part: for every level ``chunks``, ``more`` (bitmap, lowest bit first) and ``ranks`` (unsigned 64-bit, little-endian),
and ``documents``, an Arrow table of keys and first tokens.
"""

from __future__ import annotations

import io
import json
import posixpath
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.llm.columns import saved
from tabulon.session import filesystem_of

MAGIC = b"DACTOKEN"
#: Chunks whose bits one entry of a rank directory counts.
RUN = 512
#: Characters of text tokenized together, words whose ids a worker keeps, and tokens after which a file ends.
PART, CACHE, FILE_TOKENS = 1 << 23, 1_500_000, 1 << 23
#: A blank before other white space; there, words are not tokenized apart.
ODD_BLANKS = r" [\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def encode_ids(ids: np.ndarray) -> list[dict[str, np.ndarray]]:
    """The levels of unsigned 32-bit ids: their chunks, bitmaps and rank directories."""
    levels, ids = [], ids.astype(np.uint32, copy=False)
    while True:
        more = ids > 255
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RUN // 8), dtype=np.uint64) if len(bits) else np.zeros(0, np.uint64)
        levels.append({"chunks": ids.astype(np.uint8), "more": bits, "ranks": np.concatenate([[0], np.cumsum(ones[:-1])]).astype("<u8")})
        ids = ids[more] >> 8
        if not len(ids):
            return levels


def write_file(sink, ids: np.ndarray, keys: pa.Array, starts: np.ndarray) -> None:
    """Writes ``ids`` and the documents that begin at ``starts`` to a binary stream."""
    table, documents = io.BytesIO(), pa.table({"key": keys, "start": pa.array(starts, pa.int64())})
    with pa.ipc.new_stream(table, documents.schema) as stream:
        stream.write_table(documents)
    levels, at, parts, places = encode_ids(ids), 0, [], []
    for level in levels:
        place = {}
        for name, part in level.items():
            place[name], at = at, at + part.nbytes
            parts.append(part.tobytes())
        places.append(place)
    header = json.dumps({"tokens": len(ids), "levels": places, "documents": [at, table.tell()]}).encode()
    for part in (MAGIC, len(header).to_bytes(8, "little"), header, *parts, table.getvalue()):
        sink.write(part)


class TokenFile:
    """Tokens of a file by position, read from any seekable binary stream."""

    def __init__(self, source):
        self.source = source
        if self._read(0, 8) != MAGIC:
            raise ValueError("not a token file")
        size = int.from_bytes(self._read(8, 8), "little")
        header = json.loads(self._read(16, size))
        self.begin, self.tokens, self.levels, self._documents = 16 + size, header["tokens"], header["levels"], header["documents"]

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def _part(self, level: int, name: str, at: int, size: int) -> bytes:
        return self._read(self.begin + self.levels[level][name] + at, size)

    def documents(self) -> pa.Table:
        """The keys of the file's documents and where their tokens start."""
        return pa.ipc.open_stream(self._read(self.begin + self._documents[0], self._documents[1])).read_all()

    def _going_on(self, level: int, at: int) -> int:
        """How many of the first ``at`` chunks of a level go on in the next."""
        if not at:
            return 0
        run = (at - 1) // RUN
        bits = np.unpackbits(np.frombuffer(self._part(level, "more", run * RUN // 8, RUN // 8), np.uint8), bitorder="little")
        return int.from_bytes(self._part(level, "ranks", run * 8, 8), "little") + int(bits[: at - run * RUN].sum())

    def token(self, at: int) -> int:
        """The id at a position."""
        return int(self.ids(at, at + 1)[0])

    def ids(self, begin: int, end: int) -> np.ndarray:
        """The ids from position ``begin`` up to, but without, ``end``."""
        if not 0 <= begin <= end <= self.tokens:
            raise IndexError(f"tokens {begin} to {end} of {self.tokens}")
        out, places = np.zeros(end - begin, np.uint32), slice(None)
        for level in range(len(self.levels)):
            if begin == end:
                break
            chunks = np.frombuffer(self._part(level, "chunks", begin, end - begin), np.uint8)
            out[places] |= chunks.astype(np.uint32) << (8 * level)
            bits = np.frombuffer(self._part(level, "more", begin // 8, -(-end // 8) - begin // 8), np.uint8)
            more = np.unpackbits(bits, bitorder="little")[begin % 8 :][: end - begin].astype(bool)
            places = np.flatnonzero(more) if level == 0 else places[more]
            begin = self._going_on(level, begin)
            end = begin + len(places)
        return out


class BlankTokenizer:
    """Token ids of texts under a byte-level tokenizer that starts a new piece at a blank before a word.

    Distinct words are tokenized once, many at a time, and kept with their ids in flat arrays.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[n for piece, n in vocabulary.items() if piece.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        blank = self._encode([" "])
        self.words, self.values, self.ends = pa.array([""], pa.large_string()), blank[0], np.array([0, len(blank[0])])

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: pa.Array) -> None:
        """Keeps the ids of new words, each as it is after a blank."""
        values, sizes = [self.values], []
        for at in range(0, len(words), 5_000):
            some = words[at : at + 5_000].to_pylist()
            ids = self._encode([" " + " ".join(some)])[0]
            cuts = np.flatnonzero(self.begins[ids])
            if len(cuts) != len(some):
                each = self._encode([" " + word for word in some])
                ids, cuts = np.concatenate(each), np.cumsum([0, *map(len, each[:-1])])
            values.append(ids)
            sizes.append(np.diff(cuts, append=len(ids)))
        self.words = pa.concat_arrays([self.words, words])
        self.values, self.ends = np.concatenate(values), np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        texts = texts.cast(pa.large_string()).fill_null("")
        odd = pc.match_substring_regex(texts, ODD_BLANKS)
        plain = pc.if_else(odd, "", texts)
        lists = pc.split_pattern(plain, " ")
        starts = np.asarray(lists.offsets)
        coded = lists.flatten().dictionary_encode()
        if len(self.words) > CACHE:
            self._forget()
        places, n = pc.index_in(coded.dictionary, self.words), len(self.words)
        new = np.asarray(places.is_null())
        places = np.asarray(places.fill_null(0)).copy()
        if new.any():
            self._learn(coded.dictionary.filter(pa.array(new)))
            places[new] = np.arange(n, len(self.words))
        known = places[np.asarray(coded.indices)]
        begins, sizes = self.ends[known], self.ends[known + 1] - self.ends[known]

        # the first word of a text follows no blank, and a text with odd blanks is tokenized as a whole
        own = self._encode(pc.if_else(odd, texts, lists.flatten().take(pa.array(starts[:-1]))).to_pylist())
        values = np.concatenate([self.values, *own])
        sizes[starts[:-1]] = [len(e) for e in own]
        begins[starts[:-1]] = len(self.values) + np.cumsum([0, *sizes[starts[:-1]][:-1]])
        before = np.concatenate([[0], np.cumsum(sizes)])
        return values[np.repeat(begins - before[:-1], sizes) + np.arange(before[-1])], np.diff(before[starts])


def _parts(texts: pa.Array, size: int):
    """Ranges of rows with about ``size`` characters, one row at least."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)) + 1)
    begin = 0
    while begin < len(ends):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + size, "right")))
        yield begin, end
        begin = end


def _writer(folder: str, tokenizer: str, end_id: int, file_tokens: int, kept: Broadcast):
    def write(batches):
        if not kept.value:
            kept.value.append(BlankTokenizer(tokenizer))
        coder, part, before = kept.value[0], TaskContext.get().partitionId(), 0
        ids, keys, sizes, held = [], [], [], 0

        def flush():
            path = f"{folder}/{part:06d}-{before:014d}-{uuid.uuid4().hex}.tokens"
            filesystem, inner = filesystem_of(path)
            filesystem.create_dir(posixpath.dirname(inner), recursive=True)
            with filesystem.open_output_stream(inner) as sink:
                write_file(sink, np.concatenate(ids), pa.concat_arrays(keys), np.cumsum([0, *np.concatenate(sizes)[:-1]]))
            return pa.RecordBatch.from_pydict({"path": [path], "part": pa.array([part], pa.int32()), "before": [before], "tokens": [held]})

        for batch in batches:
            for begin, end in _parts(batch.column(1), PART):
                found, lengths = coder.ids(batch.column(1)[begin:end])
                ids.append(np.insert(found, np.cumsum(lengths), end_id))
                keys.append(batch.column(0)[begin:end])
                sizes.append(lengths + 1)
                held += len(ids[-1])
                if held >= file_tokens:
                    yield flush()
                    before, ids, keys, sizes, held = before + held, [], [], [], 0
        if keys:
            yield flush()

    return write


def write_tokens(df: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Writes the token ids of all texts to files in ``folder``, in ascending order of ``key``; returns a row per file.

    ``tokenizer`` is the path of a tokenizer file, the same on every executor, and ``folder`` is shared by
    all. Each document is its ids and ``end_id``. Null texts are empty, null keys come first, and repeated rows are written
    each time, next to each other. A file ends after about ``file_tokens`` tokens, but never within a document.
    The result has ``path``, ``start`` (tokens in all files before) and ``tokens``. Only the files that it lists count: a
    task that runs twice leaves files that nothing names.
    """
    order = [F.col("key"), F.xxhash64("text")]
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    kept = df.sparkSession.sparkContext.broadcast([])  # each worker's tokenizer, kept from task to task
    files = saved(rows.mapInArrow(_writer(folder, tokenizer, end_id, file_tokens, kept), "path string, part int, before long, tokens long"))
    parts = files.groupBy("part").agg(F.sum("tokens").alias("all"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("first"))
    return files.join(starts, "part").select("path", (F.col("first") + F.col("before")).alias("start"), "tokens")


def read_tokens(files: DataFrame, key: str = "doc_id", kind: str = "long") -> DataFrame:
    """The documents in the files that ``write_tokens`` lists, read back from them.

    Returns ``key`` (of the type ``kind``), ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``, the
    ids as little-endian unsigned 32-bit integers.
    """

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                filesystem, inner = filesystem_of(path)
                with filesystem.open_input_file(inner) as source:
                    file = TokenFile(source)
                    documents = file.documents().combine_chunks()
                    starts = np.append(documents["start"].to_numpy(), file.tokens)
                    for at in range(0, len(documents), 1_000):
                        cuts = starts[at : at + 1_001]
                        ids = file.ids(int(cuts[0]), int(cuts[-1])).astype("<u4").tobytes()
                        own = [ids[a:b] for a, b in zip((cuts[:-1] - cuts[0]) * 4, (cuts[1:] - cuts[0]) * 4)]
                        keys = documents["key"].slice(at, len(own)).combine_chunks()
                        yield pa.RecordBatch.from_arrays([keys, pa.array(start + cuts[:-1]), pa.array(np.diff(cuts)), pa.array(own, pa.binary())], ["key", "start", "n_tokens", "ids"])

    tasks = min(max(files.count(), 1), 10_000)
    return files.select("path", "start").repartition(tasks).mapInArrow(read, f"key {kind}, start long, n_tokens long, ids binary").withColumnRenamed("key", key)
