"""Repetition coverage: how much of a text lies in repeated word n-grams and lines.

Rolling hashes over the words of many texts at a time find the n-grams that
occur twice or more in one text.  A text passes if, for every length, the share
of its characters inside repeated n-grams stays within a limit, and likewise
for repeated lines.  Any long text repeats many short phrases, so of those only
the one that fills most of it counts.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from litcrawl.llm.words import BLANK, mix, ngram_hashes, span_hashes, text_slices, word_spans
from litcrawl.llm.workers import map_batches

# Most of a text's word characters that repeated n-grams of each length, or repeated lines, may cover.
# One passage that comes twice in a short text stays below.
NGRAM_LIMITS = {5: 0.25, 7: 0.22, 10: 0.20}
LINE_LIMIT = 0.20
# The same for the one phrase of 2 to 4 words that fills most of a text and comes at least OFTEN times.
# Texts labelled as good stay below 0.05, junk that repeats phrases starts at 0.16.
PHRASE_LIMITS = {2: 0.15, 3: 0.15, 4: 0.15}
OFTEN = 3
MIN_WORDS = 10
REPEAT_WORDS_PERCENT = 20

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_ADDED = StructType([
    *(StructField(name, LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    StructField("ngram_shares", ArrayType(DoubleType())), StructField("phrase_shares", ArrayType(DoubleType())),
    StructField("line_share", DoubleType()),
    StructField("base_failed", BooleanType()), StructField("kept", BooleanType())])


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _repeated(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which keys occur more than once within their row; ``rows`` ascends."""
    order = np.argsort(keys ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    key, row = keys[order], rows[order]
    same = (key[1:] == key[:-1]) & (row[1:] == row[:-1])
    out = np.zeros(len(keys), dtype=bool)
    out[order] = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(keys) else False
    return out


def _heaviest(keys: np.ndarray, rows: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Which keys are the one of their row that has the most characters in all, if it comes ``OFTEN`` times."""
    if not len(keys):
        return np.zeros(0, dtype=bool)
    order = np.argsort(keys ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    key, row = keys[order], rows[order]
    first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (row[1:] != row[:-1])]))
    times = np.diff(np.append(first, len(keys)))
    often = np.flatnonzero(times >= OFTEN)
    at = first[often]
    rank = np.lexsort((key[at], times[often] * chars[order[at]], row[at]))
    of = row[at][rank]
    best = np.zeros(len(first), dtype=bool)
    best[often[rank[np.append(of[1:] != of[:-1], True)]] if len(rank) else often] = True
    out = np.zeros(len(keys), dtype=bool)
    out[order] = np.repeat(best, times)
    return out


def _covered(repeated: np.ndarray, n: int, words: int) -> np.ndarray:
    """The words inside a repeated n-gram."""
    edges = np.zeros(words + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    edges[starts] += 1
    edges[starts + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure(data: np.ndarray, bounds: np.ndarray, lengths=tuple(NGRAM_LIMITS)) -> dict[str, np.ndarray]:
    """Counts and repeated shares of the texts ``data[bounds[i]:bounds[i + 1]]``."""
    start, end, row = word_spans(data, bounds)
    texts = len(bounds) - 1
    first_word = np.searchsorted(row, np.arange(texts + 1))
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    chars = points[end] - points[start]
    char_sums = np.concatenate([[0], np.cumsum(chars)])
    word_chars = np.diff(char_sums[first_word])
    hashes = span_hashes(data, start, end)
    out = {"n_words": np.diff(first_word), "word_chars": word_chars, "n_symbols": _sums(_SYMBOL[data], bounds)}

    shares = {}
    for n, phrase in [*((n, True) for n in PHRASE_LIMITS), *((n, False) for n in lengths)]:
        grams = ngram_hashes(hashes, n)
        whole = np.flatnonzero(row[:len(grams)] == row[n - 1:]) if len(grams) else np.zeros(0, dtype=np.int64)
        repeated = np.zeros(len(grams), dtype=bool)
        repeated[whole] = (_heaviest(grams[whole], row[whole], char_sums[whole + n] - char_sums[whole]) if phrase
                           else _repeated(grams[whole], row[whole]))
        covered = _covered(repeated, n, len(row))
        shares[n, phrase] = np.diff(np.concatenate([[0], np.cumsum(covered * chars)])[first_word]) / np.maximum(word_chars, 1)
        if n == 5 and not phrase:
            out["n_repeat_words"] = _sums(covered, first_word)
    out["phrase_shares"] = np.stack([shares[n, True] for n in PHRASE_LIMITS], axis=1)
    out["ngram_shares"] = np.stack([shares[n, False] for n in lengths], axis=1)

    # Lines: from the text's start or a line feed to the next line feed or the text's end.
    feeds = np.flatnonzero(data == 10)
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    line_start = np.union1d(filled, feeds + 1)
    line_start = line_start[line_start < len(data)]
    line_end = np.concatenate([line_start[1:], [len(data)]]) if len(line_start) else line_start
    line_end = line_end - ((data[line_end - 1] == 10) if len(line_end) else 0)
    word_at = np.concatenate([[0], np.cumsum(~BLANK[data], dtype=np.int64)])
    with_word = word_at[line_end] > word_at[line_start]
    line_start, line_end = line_start[with_word], line_end[with_word]
    line_row = np.searchsorted(bounds, line_start, side="right") - 1
    keys = span_hashes(data, line_start, line_end)
    _, first = np.unique(mix(keys + line_row.astype(np.uint64)), return_index=True)
    again = np.ones(len(keys), dtype=bool)
    again[first] = False
    line_bounds = np.searchsorted(line_row, np.arange(texts + 1))
    out["n_dup_lines"] = _sums(again, line_bounds)
    line_chars = char_sums[np.searchsorted(start, line_end)] - char_sums[np.searchsorted(start, line_start)]
    out["line_share"] = np.diff(np.concatenate([[0], np.cumsum(again * line_chars)])[line_bounds]) / np.maximum(word_chars, 1)
    return out


def judge_repetition(documents: DataFrame, ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
                     line_limit: float = LINE_LIMIT, text: str = "text") -> DataFrame:
    """``documents`` without ``text``, with its counts and the verdict ``kept``.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (words in
    repeated 5-word windows), ``ngram_shares`` (by length), ``phrase_shares`` (of the
    heaviest phrase of 2, 3 and 4 words), ``line_share``,
    ``base_failed`` (under 10 words, or over 20% repeated words) and ``kept``.
    Null and empty texts have no words and fail; repeated rows get equal results.
    Existing columns of these names are replaced.
    """
    lengths = sorted({5, *ngram_limits})
    limits = np.array([ngram_limits.get(n, np.inf) for n in lengths])
    rest = [c for c in documents.columns if c != text and c not in _ADDED.names]

    def judge(batches):
        for batch in batches:
            parts = [measure(data, bounds, lengths) for _, data, bounds in text_slices(batch.column(len(rest)))]
            if not parts:
                continue
            found = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
            failed = ((found["n_words"] < MIN_WORDS)
                      | (100 * found["n_repeat_words"] > REPEAT_WORDS_PERCENT * found["n_words"]))
            kept = (~failed & (found["ngram_shares"] <= limits).all(axis=1) & (found["line_share"] <= line_limit)
                    & (found["phrase_shares"] <= list(PHRASE_LIMITS.values())).all(axis=1))
            found |= {"base_failed": failed, "kept": kept, "ngram_shares": list(found["ngram_shares"]),
                      "phrase_shares": list(found["phrase_shares"])}
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(found[c]) for c in _ADDED.names)],
                                             names=[*rest, *_ADDED.names])

    return map_batches(documents.select(*rest, text), judge,
                       StructType([*documents.select(*rest).schema.fields, *_ADDED.fields]))
