"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One linear classifier per bit, over the
three-byte sequences of a text, predicts it; decoding adds up how badly each
codeword fits the predictions, weighting a bit by how reliable its classifier
is, and takes the language that fits best.  Two close fits mark an ambiguous text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from litcrawl.llm.words import LOWER_ASCII, text_slices
from litcrawl.llm.workers import map_batches, small_batches

FEATURES = 4096
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.6
CHECKED = 5  # one in so many texts of the sample is held out to find how badly texts of known languages fit


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` has a row of -1 and 1 per language; ``weights`` a column per bit, the last row its bias.

    ``worst_fit`` is the mean loss of a bit up to which texts count as in a known language.
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    worst_fit: float = float("inf")


def codewords(languages: int, most_bits: int = 63, seed: int = 0) -> np.ndarray:
    """Codewords of -1 and 1: all ways to split the languages in two, or many random ones."""
    if languages <= 6:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1.0, -1.0)
    rng = np.random.default_rng(seed)
    columns = np.stack([rng.permutation(np.arange(languages) % 2) for _ in range(most_bits)], axis=1)
    return np.where(columns, 1.0, -1.0)


def features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed three-byte sequences, one row per text.

    ASCII letters and the accented letters of Latin-1 count in lower case.
    """
    texts = len(bounds) - 1
    low = LOWER_ASCII[data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    low[accented] += 0x20
    codes = low.astype(np.uint32)
    grams = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16 if len(codes) > 2 else codes[:0]
    row = np.repeat(np.arange(texts), np.diff(bounds))[:len(grams)]
    inside = np.arange(len(grams)) + 3 <= bounds[row + 1]
    place = (grams * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    counts = np.bincount((row * FEATURES + place)[inside], minlength=texts * FEATURES).reshape(texts, FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def train(labelled: DataFrame, per_language: int = 1000, rounds: int = 300, penalty: float = 1e-5,
          find_worst_fit: bool = False) -> LanguageModel:
    """Fit a model to ``doc_id, text, lang``; rows without a text or language don't count.

    With ``find_worst_fit``, a part of the sample is held out. The model's limit is then
    halfway from the worst fit among these texts to that of guessing every bit.

    ``per_language`` bounds the sample: about so many texts of each language,
    chosen by a hash of ``doc_id``, have their features sent to the driver.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((0, 0)), np.zeros((FEATURES + 1, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for c in counts for x in (c, min(1.0, per_language / counts[c]))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def extract(batches):
        for batch in batches:
            for start, data, bounds in text_slices(batch.column(0)):
                packed = [row.tobytes() for row in features(data, bounds).astype(np.float16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(packed, pa.binary()), batch.column(1).slice(start, len(packed))], names=["x", "lang"])

    sample = map_batches(rows.where(draw < share[F.col("lang")]).select("text", "lang"), extract,
                         "x binary, lang string").toArrow()
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), dtype=np.float16).reshape(-1, FEATURES).astype(np.float32)
    label = np.array([languages.index(v) for v in sample["lang"].to_pylist()], dtype=np.int64)
    codes = codewords(len(languages))
    held_x = held_label = None
    if find_worst_fit and len(label) >= 2 * CHECKED:
        held = np.arange(len(label)) % CHECKED == 0
        held_x, held_label, x, label = x[held], label[held], x[~held], label[~held]
    weights = _logistic(x, codes[label], np.bincount(label, minlength=len(languages))[label], rounds, penalty)
    margins = x @ weights[:-1] + weights[-1]
    right = (np.sign(margins) == codes[label]).mean(axis=0) if len(label) else np.zeros(codes.shape[1])
    model = LanguageModel(languages, codes, weights, np.clip(2 * right - 1, 0.01, 1.0))
    if held_x is None:
        return model
    fits = losses(model, held_x @ weights[:-1] + weights[-1]).min(axis=1) / model.reliability.sum()
    return replace(model, worst_fit=(float(fits.max()) + np.log(2)) / 2)


def _logistic(x: np.ndarray, y: np.ndarray, class_size: np.ndarray, rounds: int, penalty: float) -> np.ndarray:
    """Logistic regression of every bit at once by accelerated gradient steps; classes weigh the same."""
    share = (1.0 / class_size / len(np.unique(class_size)) if len(class_size) else class_size)[:, None]
    share = share / max(share.sum(), 1e-12)
    weights = np.zeros((x.shape[1] + 1, y.shape[1]), dtype=np.float32)
    ahead = weights
    for k in range(rounds):
        pull = (share * y / (1 + np.exp(np.clip(y * (x @ ahead[:-1] + ahead[-1]), -30, 30)))).astype(np.float32)
        slope = np.concatenate([x.T @ pull, pull.sum(axis=0, keepdims=True)]) - penalty * ahead
        new = ahead + 2.0 * slope  # rows have length 1 and a bias of 1, so the curvature is at most 1/2
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights


def losses(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """How badly the codeword of every language (columns) fits the margins of the bits."""
    return np.einsum("b,tcb->tc", model.reliability,
                     np.logaddexp(0, -np.clip(margins, -30, 30)[:, None, :] * model.codes[None, :, :]))


def decode(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """The probability of every language (columns) for the margins of the bits."""
    fit = -losses(model, margins)
    fit = np.exp(fit - fit.max(axis=1, keepdims=True))
    return fit / fit.sum(axis=1, keepdims=True)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text",
             worst_fit: float = float("inf")) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A null text, one without a letter, and any text under a model of no language
    get ``und`` with score 0 and are not ambiguous, and so does a text whose best
    codeword has a mean loss above ``worst_fit``.  Repeated rows get equal
    results; existing columns of these names are replaced.
    """
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                        StructField("ambiguous", BooleanType())])
    kept = documents.select(*[c for c in documents.columns if c not in added.names])
    at = kept.columns.index(text)
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def predict(batches):
        for batch in small_batches(batches):
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            for start, data, bounds in text_slices(batch.column(at)):
                known = np.array([has_letter(data[a:b]) for a, b in zip(bounds, bounds[1:])])
                if known.any() and model.languages:
                    margins = features(data, bounds) @ model.weights[:-1] + model.weights[-1]
                    known &= losses(model, margins).min(axis=1) <= worst_fit * max(model.reliability.sum(), 1e-12)
                    chance = decode(model, margins)
                    here = slice(start, start + len(known))
                    best[here] = np.where(known, chance.argmax(axis=1), len(names) - 1)
                    score[here] = np.where(known, chance.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score),
                 pa.array((score < AMBIGUOUS_BELOW) & (best < len(names) - 1))],
                names=[*batch.schema.names, *added.names])

    return map_batches(kept, predict, StructType([*kept.schema.fields, *added.fields]))


_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


def has_letter(data: np.ndarray | Sequence[int]) -> bool:
    """Whether UTF-8 bytes hold a letter of any script."""
    if _ASCII_LETTER[data[:64]].any() or _ASCII_LETTER[data].any():
        return True
    return any(map(str.isalpha, bytes(data).decode("utf-8", "replace")))
