"""Token counts under a unigram vocabulary, with forward scores shared along a trie.

A word's tokens are its segmentation with the highest sum of piece scores. The best score of a
prefix does not depend on what follows, so the distinct words of a batch are taken in the
order of a trie walk: each word keeps the scores of the prefix it shares with the one before it,
and only its own characters are computed. What remains at a word's end is its token count.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words whose counts a worker keeps; it then starts afresh.
CACHE = 1_000_000


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model file, scored by their rank.

    The file lists pieces by falling frequency. By Zipf's law the piece of rank r has a
    probability in proportion to 1 / r, so its score is -ln(r) less a constant.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [model.id_to_piece(i) for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    total = math.log(sum(1 / r for r in range(1, len(plain) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(plain, 1)}


class TokenCounter:
    """Counts the tokens of words; a character in no piece is one token per UTF-8 byte."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces, self.known = pieces, {}
        self.longest = max(map(len, pieces), default=1)
        self.rare = min(pieces.values(), default=0.0) - 10

    def learn(self, words: set[str]) -> None:
        if len(self.known) > CACHE:
            self.known = {}
        get, longest, before = self.pieces.get, self.longest, ""
        scores, counts = [0.0], [0]
        for word in sorted(words - self.known.keys()):
            token, shared = "▁" + word, 0
            for a, b in zip(token, before):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(token) + 1):
                size = len(token[end - 1].encode("utf-8", "surrogatepass"))
                best, count = scores[end - 1] + self.rare * size, counts[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = get(token[start:end])
                    if score is not None and scores[start] + score > best:
                        best, count = scores[start] + score, counts[start] + 1
                scores.append(best)
                counts.append(count)
            self.known[word], before = counts[-1], token


def count_tokens(df: DataFrame, pieces: dict[str, float], text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of each text; null and empty texts have none.

    Words are parted by white space and begin with the vocabulary's word mark. ``into`` must not
    be a column of ``df``.
    """
    shared = df.sparkSession.sparkContext.broadcast(pieces)
    ready: list[TokenCounter] = []

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(TokenCounter(shared.value))
        counter, out = ready[0], []
        for at in range(0, len(texts), 1000):
            words = [(t or "").split() for t in texts[at : at + 1000].to_pylist()]
            counter.learn(set().union(*words))
            known = counter.known.__getitem__
            out += [sum(map(known, own)) for own in words]
        return pa.array(out, pa.int64())

    return df.withColumn(into, count(F.col(text)))
