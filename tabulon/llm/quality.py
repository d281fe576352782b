"""Document quality by a factorisation machine.

Features are the shares of hashed words, statistics of a text's structure and numeric metadata. The
score adds a weight for each feature and the inner product of two features' factors for each pair;
by the identity sum_{i<j} <v_i, v_j> x_i x_j = 1/2 sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2) that takes
time in proportion to the features, not the pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash buckets for words; the structure statistics follow them.
BUCKETS = 2048
STATISTICS = 11


def features(texts: list[bytes | None], numbers: np.ndarray) -> np.ndarray:
    """A row of features for each UTF-8 text and its metadata; null texts are empty."""
    out = np.zeros((len(texts), BUCKETS + STATISTICS + numbers.shape[1]), np.float32)
    for row, text in enumerate(texts):
        text = text or b""
        words, lines = text.lower().split(), text.split(b"\n")
        kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(len(text), 1)
        counts = np.bincount(np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS, minlength=BUCKETS)
        n, letters = max(len(words), 1), kinds[65:91].sum() + kinds[97:123].sum()
        out[row, :BUCKETS] = np.sqrt(counts / n)
        out[row, BUCKETS : BUCKETS + STATISTICS] = (
            np.log1p(len(text)) / 10, np.log1p(len(words)) / 10, len(text) / n / 20, kinds[65:91].sum(), kinds[48:58].sum(), letters,
            kinds[128:].sum(), 1 - letters - kinds[128:].sum() - kinds[48:58].sum() - kinds[32] - kinds[10], counts.max() / n, np.count_nonzero(counts) / min(n, BUCKETS), 1 - len(set(lines)) / len(lines),
        )
    out[:, BUCKETS + STATISTICS :] = np.log1p(np.maximum(np.nan_to_num(numbers), 0)) / 10
    return out


@dataclass
class FactorisationMachine:
    """Means and scales of the features, a bias, and a weight and a vector of factors for each feature."""

    mean: np.ndarray
    scale: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        sums = x @ self.factors
        return self.bias[0] + x @ self.weights + 0.5 * (sums**2 - (x**2) @ self.factors**2).sum(axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the label 1."""
        return 1 / (1 + np.exp(-np.clip(self.margin((rows - self.mean) * self.scale), -30, 30)))


def train(rows: np.ndarray, labels: np.ndarray, rank: int = 8, steps: int = 600, rate: float = 0.003, decay: float = 1e-3) -> FactorisationMachine:
    """A machine fitted by ``steps`` Adam steps on the logistic loss, however many rows there are."""
    rng = np.random.default_rng(0)
    scale = 1 / np.maximum(rows.std(axis=0), 1e-2) / np.where(np.arange(rows.shape[1]) < BUCKETS, np.sqrt(BUCKETS), 1)
    model = FactorisationMachine(rows.mean(axis=0), scale.astype(np.float32), np.zeros(1, np.float32), np.zeros(rows.shape[1], np.float32), rng.normal(0, 0.01, (rows.shape[1], rank)).astype(np.float32))
    rows = (rows - model.mean) * model.scale
    parameters = [model.bias, model.weights, model.factors]
    first, second, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    while step < steps:
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 128):
            x, step = rows[order[at : at + 128]], step + 1
            error = (1 / (1 + np.exp(-np.clip(model.margin(x), -30, 30))) - labels[order[at : at + 128]]).astype(np.float32) / len(x)
            pull = x.T @ (error[:, None] * (x @ model.factors)) - ((x**2).T @ error)[:, None] * model.factors
            slopes = [error.sum(keepdims=True), x.T @ error + decay * model.weights, pull + decay * model.factors]
            for p, m, v, slope in zip(parameters, first, second, slopes):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def _numbers(columns: list[pa.Array], n: int) -> np.ndarray:
    return np.stack([c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in columns], axis=1) if columns else np.zeros((n, 0))


def fit(labelled: DataFrame, text: str = "text", label: str = "label", numbers: tuple[str, ...] = ()) -> FactorisationMachine:
    """A machine from rows with a 0/1 ``label``; null labels are left out.

    The features of all rows come to the driver, so pass a bounded sample. Without a row every text scores 0.5.
    """

    @F.arrow_udf("binary")
    def rows_of(texts: pa.Array, *numbers: pa.Array) -> pa.Array:
        return pa.array([r.tobytes() for r in features(texts.cast(pa.binary()).to_pylist(), _numbers(numbers, len(texts)))], pa.binary())

    rows = labelled.where(F.col(label).isNotNull()).select(rows_of(F.col(text), *map(F.col, numbers)).alias("x"), F.col(label).alias("y")).collect()
    if not rows:
        width = BUCKETS + STATISTICS + len(numbers)
        return FactorisationMachine(*(np.full(size, value, np.float32) for size, value in ((width, 0), (width, 1), (1, 0), (width, 0), ((width, 1), 0))))
    return train(np.stack([np.frombuffer(r["x"], np.float32) for r in rows]), np.array([r["y"] for r in rows], np.float32))


def score(df: DataFrame, model: FactorisationMachine, text: str = "text", numbers: tuple[str, ...] = (), into: str = "score") -> DataFrame:
    """``df`` with the probability of label 1 for each whole text, empty and null ones too; equal texts score alike.

    ``numbers`` are the metadata columns that the model was fitted with; ``into`` must not be a column of ``df``.
    """
    shared = df.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def of(texts: pa.Array, *numbers: pa.Array) -> pa.Array:
        machine, values = FactorisationMachine(**shared.value), _numbers(numbers, len(texts))
        parts = [machine.score(features(texts[at : at + 500].cast(pa.binary()).to_pylist(), values[at : at + 500])) for at in range(0, len(texts), 500)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())

    return df.withColumn(into, of(F.col(text), *map(F.col, numbers)))
