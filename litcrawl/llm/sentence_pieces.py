"""SentencePiece encoding and decoding for vocabularies of merges.

Blanks are written as ``▁``, and one stands before the text.  An agenda holds the
neighbouring symbols that together are a piece of the vocabulary.  The pair whose
piece scores highest is joined first, of equal ones the leftmost, and the pairs
that this makes join the agenda.  Symbols in no piece become their UTF-8 bytes.

No piece has a ``▁`` behind another character, so words are encoded one by one,
and a task remembers those it has met.  It checks each new word against the
sentencepiece library, a batch of words at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as model_format

from litcrawl.llm.workers import map_batches

BLANK = "▁"
SLICE_CHARS = 1 << 19
KNOWN_CHARS = 6_000_000  # of words whose ids are kept; about 0.1 GB
LONG_WORD = 200
NO_PAIR = 1 << 30
BREAK = "\0"  # is in no piece, so nothing is joined across it


class EncodingDiffers(RuntimeError):
    """The agenda and the sentencepiece library encode a word differently."""


def merge(word: str, ranks: Mapping[str, int]) -> list[str]:
    """The pieces of a word, found by joining the best pair of neighbours again and again.

    An entry of the agenda is a piece's rank (the higher its score, the lower) and where its first symbol stands.
    """
    symbols = list(word)
    end = len(symbols)
    after = list(range(1, end + 1))
    before = list(range(-1, end))
    rank_of = ranks.get
    agenda = [rank << 32 | i for i, rank in enumerate(map(rank_of, map(str.__add__, word, word[1:]))) if rank is not None]
    heapify(agenda)
    while agenda:
        best = heappop(agenda)
        left = best & 0xFFFFFFFF
        right = after[left]
        if right == end or not symbols[left]:
            continue
        joined = symbols[left] + symbols[right]
        if rank_of(joined) != best >> 32:
            continue  # one of the two was joined to another symbol meanwhile
        symbols[left], symbols[right] = joined, ""
        after[left] = right = after[right]
        before[right] = left
        if right < end and (rank := rank_of(joined + symbols[right])) is not None:
            heappush(agenda, rank << 32 | left)
        left = before[left]
        if left >= 0 and (rank := rank_of(symbols[left] + joined)) is not None:
            heappush(agenda, rank << 32 | left)
    return [symbol for symbol in symbols if symbol]


class Merges:
    """What two pieces join to; merges many words at once, each by its own agenda."""

    def __init__(self, ids: Mapping[str, int], ranks: Mapping[str, int]):
        self.ids = ids
        joined = sorted((ids[piece[:i]] << 32 | ids[piece[i:]], rank, ids[piece]) for piece, rank in ranks.items()
                        for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids)
        self.pairs, self.ranks, self.joined = np.array([*joined, (1 << 62, NO_PAIR, 0)], dtype=np.int64).T.copy()

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where in the table the pairs stand; its last entry for those that don't join."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, at, len(self.pairs) - 1)

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word's pieces, as by :func:`merge`; in each round, every word joins its best pair."""
        if not words:
            return []
        pieces = np.fromiter(map(self.ids.__getitem__, "".join(words)), dtype=np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        last = np.append(word[1:] != word[:-1], True)
        entry = np.where(last, len(self.pairs) - 1, self._look_up(pieces, np.roll(pieces, -1)))
        finished = []
        while len(pieces):
            starts = np.flatnonzero(np.concatenate([[True], last[:-1]]))
            best = np.minimum.reduceat(self.ranks[entry] << 32 | np.arange(len(entry)), starts)
            over = best >> 32 == NO_PAIR
            left = best[~over] & 0xFFFFFFFF
            gone = np.repeat(over, np.diff([*starts, len(pieces)]))
            finished.append((word[gone], pieces[gone]))
            pieces[left] = self.joined[entry[left]]
            last[left] = last[left + 1]
            gone[left + 1] = True
            left -= np.cumsum(gone)[left]
            pieces, word, last, entry = pieces[~gone], word[~gone], last[~gone], entry[~gone]
            for at in (left, left[left > 0] - 1):
                entry[at] = np.where(last[at], len(self.pairs) - 1, self._look_up(pieces[at], pieces[(at + 1) % max(len(pieces), 1)]))
        word, pieces = map(np.concatenate, zip(*finished))
        ids = pieces[np.argsort(word, kind="stable")].astype("<i4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word))).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]


class Codec:
    """Encodes and decodes with one vocabulary; keeps the ids of words it has met."""

    def __init__(self, model: bytes):
        kinds = model_format.ModelProto.SentencePiece
        spec = model_format.ModelProto.FromString(model)
        plain = spec.normalizer_spec
        if (spec.trainer_spec.model_type != model_format.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback
                or plain.precompiled_charsmap or plain.remove_extra_whitespaces or not plain.add_dummy_prefix
                or any(piece.type in (kinds.USER_DEFINED, kinds.UNUSED) for piece in spec.pieces)):
            raise ValueError("needs a vocabulary of merges with byte fallback that leaves texts as they are")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids = {piece.piece: i for i, piece in enumerate(spec.pieces) if piece.type == kinds.NORMAL}
        order = {score: rank for rank, score in enumerate(sorted({piece.score for piece in spec.pieces}, reverse=True))}
        self.ranks = {piece: order[spec.pieces[i].score] for piece, i in self.ids.items() if len(piece) > 1}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = [piece.piece.replace(BLANK, " ").encode() if piece.type == kinds.NORMAL else b"" for piece in spec.pieces]
        for value, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([value])
        merged = "".join(piece for piece in self.ids if len(piece) > 1)
        if BREAK in merged or not self.ids.keys() >= {BLANK, *merged} or any(BLANK in piece.lstrip(BLANK) for piece in self.ids):
            raise ValueError("needs pieces that don't reach into the next word, and all characters of pieces as pieces")
        joining = "".join(map(re.escape, sorted(set(merged) - {BLANK}))) or BREAK
        self.split = re.compile(f"{BLANK}*[{joining}]+|{BLANK}+|[^{joining}]").findall
        self.merges = Merges(self.ids, self.ranks)
        self.after_break = len(self.library.encode(BREAK))
        self.words: dict[str, bytes] = {}
        self.chars = 0

    def _learn(self, words: Iterable[str]) -> None:
        """Encode new words, and compare them with the library's encoding."""
        words = sorted(words, key=len)
        short, long = bisect_right(words, 1, key=len), bisect_right(words, LONG_WORD, key=len)
        found = [np.array([self.ids[c]] if c in self.ids else [self.byte_ids[b] for b in c.encode()], dtype="<i4").tobytes()
                 for c in words[:short]]
        found += self.merges.merge(words[short:long])
        found += [np.array([self.ids[piece] for piece in merge(word, self.ranks)], dtype="<i4").tobytes() for word in words[long:]]
        # The library puts a blank before each text. Other words, and a lone blank, go behind a character that never joins.
        led = [word[0] == BLANK and len(word) > 1 for word in words]
        expected = self.library.encode([word[1:].replace(BLANK, " ") if blank else BREAK + word for word, blank in zip(words, led)],
                                       num_threads=1)
        expected = [ids if blank else ids[self.after_break:] for ids, blank in zip(expected, led)]
        if np.fromiter(chain.from_iterable(expected), dtype="<i4").tobytes() != b"".join(found):
            raise EncodingDiffers(str([word for word, ids, own in zip(words, expected, found)
                                       if ids != np.frombuffer(own, dtype="<i4").tolist()][:10]))
        self.words.update(zip(words, found))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [self.split((BLANK + text).replace(" ", BLANK)) if text else [] for text in texts]
        words = set().union(*split)
        new = words - self.words.keys()
        self.chars += sum(map(len, new))
        if self.chars > KNOWN_CHARS:
            self.words.clear()
            new, self.chars = words, sum(map(len, words))
        self._learn(new)
        return [b"".join(map(self.words.__getitem__, of)) for of in split]

    def decode(self, encoded: list[bytes]) -> list[str]:
        """The text that the ids of each encoding stand for, without the blank put before it."""
        texts = (b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, dtype="<i4").tolist())) for ids in encoded)
        return [text.removeprefix(b" ").decode("utf-8", "replace") for text in texts]


@lru_cache(maxsize=1)
def codec(model: bytes) -> Codec:
    """The worker's codec; it stays for the tasks that follow."""
    return Codec(model)


def _id_lists(encoded: list[bytes]) -> pa.Array:
    bounds = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))


def _slices(batch: pa.RecordBatch, sizes: Iterable[int]) -> Iterable[pa.RecordBatch]:
    """A batch in runs of rows of about ``SLICE_CHARS`` characters."""
    start = total = 0
    for row, size in enumerate(sizes):
        total += size
        if total >= SLICE_CHARS:
            yield batch.slice(start, row + 1 - start)
            start, total = row + 1, 0
    if start < len(batch):
        yield batch.slice(start)


def encode(documents: DataFrame, model: bytes, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``documents`` with ``ids``, the array of the token ids of ``text``.

    ``model`` is the content of a model file.  Given a name for ``decoded``, the
    text that the ids stand for follows: the text itself, but with a blank for any
    ``▁``.  Null and empty texts give no ids and an empty text; repeated rows give
    equal ones.  Existing columns of these names are replaced.
    """
    added = [StructField(ids, ArrayType(IntegerType(), False))] + ([StructField(decoded, StringType())] if decoded else [])
    kept = documents.select(*[c for c in documents.columns if c not in (ids, decoded)])

    def apply(batches):
        for whole in batches:
            for batch in _slices(whole, pc.binary_length(whole.column(text)).fill_null(0).to_pylist()):
                encoded = codec(model).encode(batch.column(text).to_pylist())
                columns = [*batch.columns, _id_lists(encoded)] + ([pa.array(codec(model).decode(encoded), pa.string())] if decoded else [])
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *(f.name for f in added)])

    return map_batches(kept, apply, StructType([*kept.schema.fields, *added]))


def decode(encoded: DataFrame, model: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the text that the array ``ids`` stands for; null or no ids give an empty text."""
    kept = encoded.select(*[c for c in encoded.columns if c != decoded])

    def apply(batches):
        for batch in batches:
            lists = [np.array(of or [], dtype="<i4").tobytes() for of in batch.column(ids).to_pylist()]
            yield batch.append_column(decoded, pa.array(codec(model).decode(lists), pa.string()))

    return map_batches(kept, apply, StructType([*kept.schema.fields, StructField(decoded, StringType())]))
