"""Byte-level BPE encoding and decoding by DuckDB queries inside each task.

A task splits its texts into words and asks an in-process DuckDB for the tokens
of those it has not met yet.  A recursive query joins each word's
neighbouring tokens with the merge table and contracts the leftmost pair of
least rank, until no word has a pair left.  Decoding joins token ids with the
vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from litcrawl.llm.workers import map_batches, small_batches

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(SPLIT_PATTERN).findall
SLICE_CHARS = 1 << 20
KNOWN_CHARS = 2_000_000  # of words whose tokens are kept; about 40 MB

# Each word is a list of tokens between two -1, with the rank of every pair of neighbours.  A round
# contracts the first pair of least rank and looks up the two pairs that this makes.
NO_PAIR = 1 << 30
MERGE_WORDS_SQL = f"""
WITH RECURSIVE merged(word, ids, ranks, best) AS (
  SELECT word, ids, ranks, list_min(ranks) FROM words
  UNION ALL
  SELECT word, ids, ranks, list_min(ranks)
  FROM (
    SELECT word, ids[:place - 1] || [best] || ids[place + 2:] AS ids,
           ranks[:place - 2] || [coalesce(before.rank, {NO_PAIR}), coalesce(after.rank, {NO_PAIR})]
             || ranks[place + 2:] AS ranks
    FROM (SELECT *, list_position(ranks, best) AS place FROM merged WHERE best < {NO_PAIR})
    LEFT JOIN merges before ON before.first_second = ids[place - 1]::BIGINT * 4294967296 + best
    LEFT JOIN merges after ON after.first_second = best::BIGINT * 4294967296 + ids[place + 2]))
SELECT ids[2:-2] AS ids FROM merged WHERE best = {NO_PAIR} ORDER BY word
"""

# The connection has one thread, so the aggregate meets the tokens in the order of the subquery.
DECODE_SQL = """
SELECT string_agg(bytes, '') AS bytes
FROM (SELECT text, bytes FROM tokens JOIN vocabulary USING (id) ORDER BY position)
GROUP BY text ORDER BY text
"""


class Codec:
    """Encodes and decodes with one vocabulary; keeps the tokens of words it has met."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.byte_pairs = np.array([[self.ranks.get(bytes([a, b]), NO_PAIR) for b in range(256)] for a in range(256)],
                                   dtype=np.int32)
        self.words: dict[str, bytes] = {}
        self.chars = 0
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        merges = [(self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)
                  for token, rank in self.ranks.items() for i in range(1, len(token))
                  if token[:i] in self.ranks and token[i:] in self.ranks]
        pairs, ranks = zip(*merges) if merges else ((), ())
        self._fill("merges", first_second=pa.array(pairs, pa.int64()), rank=pa.array(ranks, pa.int32()))
        # A byte b is written as the character with code b, since a string can't hold every byte.
        self._fill("vocabulary", id=pa.array(self.ranks.values(), pa.int32()),
                   bytes=pa.array(token.decode("latin-1") for token in self.ranks))

    def _fill(self, table: str, **columns: pa.Array) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {table} AS SELECT * FROM given").fetchall()
        self.db.unregister("given")

    def _merge(self, words: list[bytes]) -> Iterable[bytes]:
        """The ids of each word, found by contracting pairs of its tokens."""
        data = np.frombuffer(b"\0" + b"\0\0".join(words) + b"\0", dtype=np.uint8)
        bounds = np.cumsum([0, *(len(word) + 2 for word in words)], dtype=np.int32)
        first, last = bounds[:-1], bounds[1:] - 1
        ids = self.byte_ids[data]
        ids[first] = ids[last] = -1
        ranks = np.append(self.byte_pairs[data[:-1], data[1:]], np.int32(NO_PAIR))
        ranks[first] = ranks[last - 1] = ranks[last] = NO_PAIR
        self.db.register("words", pa.table({
            "word": np.arange(len(words), dtype=np.int32), "ids": pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids)),
            "ranks": pa.ListArray.from_arrays(pa.array(bounds), pa.array(ranks))}))
        found = self.db.sql(MERGE_WORDS_SQL).to_arrow_table()["ids"].combine_chunks()
        self.db.unregister("words")
        raw = found.flatten().to_numpy().astype("<u4").tobytes()
        ends = (np.cumsum(found.value_lengths().to_numpy()) * 4).tolist()
        return [raw[start:end] for start, end in zip([0, *ends], ends)]

    def _learn(self, words: set[str]) -> None:
        """Find the ids of new words; a word that is itself a token needs no merging."""
        raw = {word: word.encode() for word in words}
        merged = []
        for word, data in raw.items():
            if data in self.ranks:
                self.words[word] = self.ranks[data].to_bytes(4, "little")
            else:
                merged.append(word)
        if merged:
            self.words.update(zip(merged, self._merge([raw[word] for word in merged])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [SPLIT(text or "") for text in texts]
        words = set().union(*split)
        new = words - self.words.keys()
        self.chars += sum(map(len, new))
        if self.chars > KNOWN_CHARS:
            self.words.clear()
            new, self.chars = words, sum(map(len, words))
        self._learn(new)
        return [b"".join(map(self.words.__getitem__, of)) for of in split]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that the ids of each text stand for."""
        counts = np.array([len(ids) // 4 for ids in encoded], dtype=np.int64)
        ids = np.frombuffer(b"".join(encoded), dtype="<u4").astype(np.int32)
        self.db.register("tokens", pa.table({"text": np.repeat(np.arange(len(encoded), dtype=np.int32), counts),
                                             "position": np.arange(len(ids), dtype=np.int32), "id": ids}))
        found = iter(self.db.sql(DECODE_SQL).to_arrow_table()["bytes"].to_pylist())
        self.db.unregister("tokens")
        return [next(found).encode("latin-1") if count else b"" for count in counts]


@lru_cache(maxsize=1)
def codec(rank_file: bytes) -> Codec:
    """The worker's codec; a task lets go of it when its texts end, since the worker lives on for other work."""
    return Codec(rank_file)


def rank_file(path: str | None = None) -> bytes:
    """A vocabulary of token ranks; by default the multilingual one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def _parts(column: pa.Array, most: int) -> Iterable[list]:
    """The values of a column in runs of about ``most`` characters or bytes."""
    part, size = [], 0
    for value in column:
        part.append(value.as_py())
        size += len(part[-1] or "")
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode(documents: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids",
           decoded: str | None = None) -> DataFrame:
    """``documents`` with the token ids of ``text``, as little-endian 32-bit integers.

    Given a name for ``decoded``, a column of the bytes that the ids stand for
    follows.  Null and empty texts give no ids; repeated rows give equal ones.
    Existing columns of these names are replaced.
    """
    steps = [(text, ids, Codec.encode)] + ([(ids, decoded, Codec.decode)] if decoded else [])
    return _convert(documents, ranks, steps)


def decode(encoded: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes its ``ids`` stand for; null or no ids give no bytes."""
    return _convert(encoded, ranks, [(ids, decoded, Codec.decode)])


def _convert(df: DataFrame, ranks: bytes, steps: list) -> DataFrame:
    targets = [target for _, target, _ in steps]
    kept = df.select(*[c for c in df.columns if c not in targets])

    def apply(batches):
        try:
            for batch in small_batches(batches):
                for source, target, convert in steps:
                    values = [value for part in _parts(batch.column(source), SLICE_CHARS)
                              for value in convert(codec(ranks), part)]
                    batch = batch.append_column(target, pa.array(values, pa.binary()))
                yield batch
        finally:
            codec.cache_clear()
            pa.default_memory_pool().release_unused()

    return map_batches(kept, apply, StructType([*kept.schema.fields, *(StructField(t, BinaryType()) for t in targets)]))
