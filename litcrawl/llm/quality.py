"""A quality classifier: naive Bayes features under a linear support vector machine.

A text is the set of its word-shape n-grams.  Each indicator is scaled by how
much likelier good texts have it than bad ones (the log-count ratio), and a
hinge-loss linear model is fitted to the scaled indicators by dual coordinate
descent (Wang and Manning, 2012; Hsieh et al., 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from litcrawl.llm.words import mix, ngram_hashes, span_hashes, text_slices, word_spans
from litcrawl.llm.workers import map_batches

FEATURES = 1 << 13
NGRAMS = (1, 2, 3)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` already hold the log-count ratios; ``scale`` and ``shift`` turn a margin into log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    scale: float
    shift: float


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 16, dtype=np.uint8)  # symbols
    classes[list(b".,;:'\"()-?")] = 8
    classes[48:58] = 4
    classes[97:123] = 2
    classes[65:91] = 1
    classes[128:] = 32
    return classes


_CLASSES = _byte_classes()


def indicators(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which hashed n-grams of word shapes each text has.

    A word's shape is the kinds of characters in it and in its last place, and
    whether it repeats the word before.
    """
    start, end, row = word_spans(data, bounds)
    found = np.zeros((len(bounds) - 1, FEATURES), dtype=bool)
    if not len(start):
        return found
    kinds = _CLASSES[data]
    edges = np.stack([start, end], axis=1).ravel()
    inside = np.bitwise_or.reduceat(np.append(kinds, 0), edges)[::2].astype(np.uint64)
    hashes = span_hashes(data, start, end)
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])])
    shape = mix(inside | kinds[end - 1].astype(np.uint64) << np.uint64(8) | again.astype(np.uint64) << np.uint64(16))
    for n in NGRAMS:
        grams = ngram_hashes(shape, n)
        whole = row[:len(grams)] == row[n - 1:] if len(grams) else np.zeros(0, dtype=bool)
        found[row[:len(grams)][whole], (grams[whole] % np.uint64(FEATURES)).astype(np.int64)] = True
    return found


def log_count_ratios(x: np.ndarray, good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """The log of how much larger each indicator's share is among good texts than among bad ones."""
    p = smoothing + x[good].sum(axis=0, dtype=np.float64)
    q = smoothing + x[~good].sum(axis=0, dtype=np.float64)
    return np.log(p / p.sum()) - np.log(q / q.sum())


def dual_coordinate_descent(x: np.ndarray, y: np.ndarray, cost: np.ndarray, epochs: int = 10,
                            seed: int = 0) -> np.ndarray:
    """The weights of a hinge-loss linear model; ``y`` is -1 or 1, ``cost`` bounds each row's multiplier."""
    rng = np.random.default_rng(seed)
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    norms = np.einsum("ij,ij->i", x, x)
    for _ in range(epochs):
        for i in rng.permutation(len(x)):
            if norms[i] > 0:
                new = min(max(alpha[i] - (y[i] * (x[i] @ weights) - 1) / norms[i], 0.0), cost[i])
                if new != alpha[i]:
                    weights += (new - alpha[i]) * y[i] * x[i]
                    alpha[i] = new
    return weights


def _constant(classes: set) -> QualityModel:
    """The model of texts that are all of one class, or of none."""
    return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0, 3.0 if 1 in classes else -3.0 if classes else 0.0)


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 6000, cost: float = 0.1) -> QualityModel:
    """Fit a model to the texts of ``documents`` (``doc_id, text``) by ``labels`` (``doc_id, quality``: 1 good, 0 bad).

    A null text is empty, a null label doesn't count.  ``max_rows`` bounds the
    sample: about half of it from each class, chosen by a hash of ``doc_id``
    before any text is read, has its indicators sent to the driver.
    """
    rows = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return _constant(set(counts))
    share = F.when(F.col("quality") == 1, min(1.0, max_rows / 2 / counts[1])).otherwise(min(1.0, max_rows / 2 / counts[0]))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def extract(batches):
        for batch in batches:
            for start, data, bounds in text_slices(batch.column(0)):
                packed = [row.tobytes() for row in np.packbits(indicators(data, bounds), axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(packed, pa.binary()), batch.column(1).slice(start, len(packed))], names=["x", "quality"])

    chosen = F.broadcast(rows.where(draw < share).distinct())  # about max_rows ids
    sample = map_batches(documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality"), extract,
                         "x binary, quality int").toArrow()
    x = np.unpackbits(np.frombuffer(b"".join(sample["x"].to_pylist()), dtype=np.uint8).reshape(-1, FEATURES // 8), axis=1)
    good = sample["quality"].to_numpy() == 1
    if len(set(good)) < 2:  # labels without a document
        return _constant(set(good))
    # The last fifth of the sample calibrates the margins of a model that has not seen it.
    fitted = np.arange(len(x)) % 5 != 4
    if len(set(good[fitted])) < 2:
        fitted[:] = True
    ratios = log_count_ratios(x[fitted], good[fitted])
    scaled = np.ones((len(x), FEATURES + 1), dtype=np.float32)
    np.multiply(x, ratios.astype(np.float32), out=scaled[:, :-1])
    scaled /= np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
    y = np.where(good, 1.0, -1.0)
    weights = dual_coordinate_descent(scaled[fitted], y[fitted], np.full(fitted.sum(), cost))
    held = ~fitted if len(set(good[~fitted])) == 2 else fitted
    scale, shift = _calibrate(scaled[held] @ weights, good[held])
    prior = np.log(counts[1] / counts[0]) - np.log(good.sum() / (~good).sum())
    return QualityModel(ratios, weights[:-1] * ratios, weights[-1], scale, shift + prior)


def _calibrate(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the log odds as a function of the margin, by damped Newton steps.

    Smoothed targets keep the slope finite where the classes are parted completely.
    """
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    line = np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-6 * len(x) * np.eye(2)
        line += np.clip(np.linalg.solve(bend, x.T @ (target - chance)), -2, 2)
    return float(line[0]), float(line[1])


def score(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, the chance (0 to 1) that a text is good.

    Null and empty texts have no indicator and share one score; repeated rows get
    equal ones.  An existing column named ``score`` is replaced.
    """
    kept = documents.drop("score")
    at = kept.columns.index(text)

    def rate(batches):
        for batch in batches:
            odds = [np.zeros(0)]
            for _, data, bounds in text_slices(batch.column(at)):
                x = indicators(data, bounds).astype(np.float32)
                norm = np.sqrt(x @ model.ratios ** 2 + 1)
                odds.append(model.scale * (x @ model.weights + model.bias) / norm + model.shift)
            chance = 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], names=[*batch.schema.names, "score"])

    return map_batches(kept, rate, StructType([*kept.schema.fields, StructField("score", DoubleType())]))
