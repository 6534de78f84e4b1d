"""Exact Jaccard join of documents on their five-word shingles.

Documents with equal shingle sets form one class from the start.  Two linked sets
share some of their smallest shingles too, so these, a third of all, are first
compared over the corpus.  Most near copies already show by the eight smallest, so
that only the others need an answer for the rest.  Of the classes that share enough
all shingles are counted, and those of which three quarters occur in other classes go on.

The join of those is size-aware (Deng, Tao and Li, 2018).  Small sets are
enumerated: two of them link exactly if they share a subset of a fixed size.
Large sets scan the inverted lists of their rarest shingles, of which partners
share at least one.  The boundary is where enumeration would cost more than the
scan.  Whatever meets in a list joins one group, and links are then checked in
full within each group.  Only a spanning forest of the links is kept, so a large
group of near copies gives as many rows as it has members, not all its pairs.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litcrawl.llm.words import LOWER_ASCII, mix, ngram_hashes, span_hashes, text_slices, word_spans
from litcrawl.llm.workers import map_batches, map_groups
from litcrawl.operators.graph import edge_components
from litcrawl.session import materialize

WORDS = 5
PERCENT = 75
PART_BYTES = 4 << 20  # of texts whose shingles a task holds at once, at about ten times the size
TOKENS_PER_BUCKET = 1 << 19  # postings that one task counts at once, at about 100 bytes each
LEFT_OUT = 11  # sixteenths of a set that the first comparison leaves out, below the three quarters that linked sets share
SMALLEST = 8  # shingles of each set that are compared before the others
FILTER_BITS = 1 << 27  # at most, told to every task; with more classes than bits, more of those without a partner go on
BITS_PER_CLASS = 64
MOST_COMMON = 1 << 20  # common shingles told to every task, at 8 bytes each
LARGEST_SMALL_SET = 12
BLOCK = 4096  # members of a group that one task compares
PIVOTS = 64

_TOKEN = np.uint64((1 << 48) - 1)  # 48 bits keep chance matches between two documents below one in a billion
_COMMON = np.uint64(1 << 48)


def overlap_needed(a: int, b: int) -> int:
    """The least intersection of two linked sets of these sizes."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def _least_overlap(size):
    """The least intersection of a set with any linked partner."""
    return -(-PERCENT * size // 100)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The distinct shingles of every text, ascending; a text under five words is one shingle."""
    data = LOWER_ASCII[data]
    start, end, row = word_spans(data, bounds)
    hashes = span_hashes(data, start, end)
    grams = ngram_hashes(hashes, WORDS) & _TOKEN
    first = np.searchsorted(row, np.arange(len(bounds))).tolist()
    out = []
    for a, b in zip(first, first[1:]):
        if b - a >= WORDS:
            out.append(np.unique(grams[a:b - WORDS + 1]))
        else:
            out.append(ngram_hashes(hashes[a:b], b - a) & _TOKEN if b > a else grams[:0])
    return out


def _class_of(tokens: np.ndarray) -> int:
    """A 64-bit digest of a set of shingles."""
    return int(mix(mix(tokens).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(tokens)))[0].astype(np.int64))


def _classes(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    sets = [tokens for _, data, bounds in text_slices(texts) for tokens in shingle_sets(data, bounds)]
    return np.array([_class_of(tokens) for tokens in sets], dtype=np.int64), sets


def _parts(batches, column: int):
    """Batches cut to texts of ``PART_BYTES`` in all, so that memory doesn't follow the size of Spark's batches."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _describe(batches):
    """Class, set size and smallest shingles of every document; the first row of each part of a batch also lists its common ones."""
    for batch in _parts(batches, 1):
        classes, sets = _classes(batch.column(1))
        _, first = np.unique(classes, return_index=True)
        tokens, counts = np.unique(np.concatenate([sets[i] for i in first] or [_NONE]), return_counts=True)
        common = tokens[counts >= max(8, len(first) // 100)].astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(classes), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([common if i == 0 else None for i in range(len(sets))], pa.list_(pa.int64())),
             pa.array([s[:SMALLEST].astype(np.int64) for s in sets], pa.list_(pa.int64()))],
            names=["doc_id", "class", "n_shingles", "common", "smallest"])


_NONE = np.zeros(0, dtype=np.uint64)


def _pack(values: np.ndarray) -> bytes:
    """Token values of up to 56 bits, seven bytes each."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 7, 8), dtype=np.uint8)
    out[:, :7] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 7)
    return out.view("<u8").ravel().astype(np.uint64)


_POSTINGS = "bucket long, classes binary, sizes binary, lengths binary, tokens binary, counts binary"
_POSTING_NAMES = ["bucket", "classes", "sizes", "lengths", "tokens", "counts"]


def _postings(bucket: np.ndarray, owner: np.ndarray, tokens: np.ndarray, counts: np.ndarray | None,
              classes: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket: its classes in turn, how many tokens each has, and these."""
    order = np.lexsort((owner, bucket))
    bucket, owner, tokens = bucket[order], owner[order], tokens[order]
    counts = counts[order] if counts is not None else None
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else np.zeros(1, int)
    rows = []
    for a, b in zip(edges.tolist(), edges[1:].tolist()):
        runs = np.flatnonzero(np.concatenate([[True], owner[a + 1:b] != owner[a:b - 1], [True]]))
        own = owner[a:b][runs[:-1]]
        rows.append((int(bucket[a]), classes[own].tobytes(), sizes[own].astype("<u4").tobytes(),
                     np.diff(runs).astype("<u4").tobytes(), _pack(tokens[a:b]),
                     counts[a:b].astype("<u2").tobytes() if counts is not None else b""))
    columns = list(zip(*rows)) or [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                      names=_POSTING_NAMES)


def _read_postings(table: pa.Table):
    """``classes, sizes, tokens, counts`` with one entry a token, over all rows of a bucket."""
    joined = {name: b"".join(table[name].to_pylist()) for name in _POSTING_NAMES[1:]}
    lengths = np.frombuffer(joined["lengths"], dtype="<u4")
    return (np.repeat(np.frombuffer(joined["classes"], dtype="<i8"), lengths),
            np.repeat(np.frombuffer(joined["sizes"], dtype="<u4"), lengths).astype(np.int64),
            _unpack(joined["tokens"]), np.frombuffer(joined["counts"], dtype="<u2"))


def _distinct(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """The classes of a batch of texts that have shingles, with these."""
    classes, sets = _classes(batch.column(0))
    _, first = np.unique(classes, return_index=True)
    first = [i for i in first.tolist() if len(sets[i])]
    return classes[first], [sets[i] for i in first]


def _among(tokens: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return np.zeros(len(tokens), dtype=bool)
    return common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens


_HEADS = "bucket long, heads binary"
_SETTLED = _TOKEN


def _dealt(by: np.ndarray, owner: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket, with twelve bytes for each shingle, half of them for its class."""
    order = np.argsort(by, kind="stable")
    by = by[order].astype(np.int64)
    packed = np.stack([owner, tokens], axis=1)[order].astype("<u8").view(np.uint8).reshape(-1, 2, 8)[:, :, :6]
    starts = np.flatnonzero(np.diff(by, prepend=-1))
    rows = [packed[a:b].tobytes() for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(by)])]
    return pa.RecordBatch.from_arrays([pa.array(by[starts]), pa.array(rows, pa.binary())], names=["bucket", "heads"])


def _deal_smallest(common: np.ndarray, buckets: int):
    """Deal the few smallest shingles of classes to buckets by shingle, without common ones."""
    def deal(batches):
        for batch in batches:
            smallest = batch.column(1)
            owner = np.repeat(batch.column(0).to_numpy().astype(np.uint64) & _TOKEN, smallest.value_lengths().to_numpy())
            tokens = smallest.flatten().to_numpy().astype(np.uint64)
            rare = ~_among(tokens, common)
            yield _dealt(mix(tokens[rare]) % np.uint64(buckets), owner[rare], tokens[rare])
    return deal


def _marked(classes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which classes have their bit set; see :func:`_class_filter`."""
    bit = classes & (8 * len(bits) - 1)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _deal_heads(common: np.ndarray, buckets: int, settled: np.ndarray | None = None):
    """Deal the smallest shingles of classes to buckets: common ones by class to a second half, the others by shingle.

    Classes in the filter ``settled`` need no answer, so they all go by the name ``_SETTLED``.
    """
    def deal(batches):
        for batch in _parts(batches, 0):
            classes, sets = _distinct(batch)
            heads = [s[:len(s) - LEFT_OUT * len(s) // 16] for s in sets]
            tokens = np.concatenate(heads or [_NONE])
            names = classes.astype(np.uint64) & _TOKEN
            if settled is not None:
                names[_marked(classes, settled)] = _SETTLED
            owner = np.repeat(names, [len(h) for h in heads])
            known = _among(tokens, common)
            by = np.where(known, mix(owner) % np.uint64(buckets) + np.uint64(buckets), mix(tokens) % np.uint64(buckets))
            asked = ~known | (owner != _SETTLED)
            yield _dealt(by[asked], owner[asked], tokens[asked])
    return deal


def _count_heads(buckets: int):
    """How many of a bucket's shingles each class shares with others, if any."""
    def count(table: pa.Table) -> pa.Table:
        packed = np.frombuffer(b"".join(table["heads"].to_pylist()), dtype=np.uint8).reshape(-1, 2, 6)
        wide = np.zeros((len(packed), 2, 8), dtype=np.uint8)
        wide[:, :, :6] = packed
        owner, tokens = wide.view("<u8")[:, :, 0].T
        order = np.lexsort((owner, tokens))
        owner, tokens = owner[order], tokens[order]
        new = np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])])
        owner, tokens = owner[new], tokens[new]
        if table["bucket"][0].as_py() < buckets:
            same = tokens[1:] == tokens[:-1]
            owner = owner[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
        known, shared = np.unique(owner[owner != _SETTLED], return_counts=True)
        return pa.table({"owner": pa.array(known.astype(np.int64)), "shared": pa.array(shared.astype(np.int64))})
    return count


def _with_shared_smallest(described: DataFrame, common: np.ndarray) -> DataFrame:
    """``class, n_shingles`` of the documents that share two or more of their few smallest shingles."""
    buckets = max(8, SMALLEST * described.count() // TOKENS_PER_BUCKET)
    dealt = map_batches(described.select("class", "smallest"), _deal_smallest(common, buckets), _HEADS)
    return _owners(described, map_groups(dealt, "bucket", _count_heads(buckets), _SHARED), "shared >= 2")


_SHARED = "owner long, shared long"


def _owners(described: DataFrame, counts: DataFrame, condition: str) -> DataFrame:
    """``class, n_shingles`` of the documents whose counts add up to what the condition asks for."""
    shared = counts.groupBy("owner").agg(F.sum("shared").alias("shared"))
    return (described.select("class", "n_shingles", F.col("class").bitwiseAND(F.lit(int(_TOKEN))).alias("owner"))
            .join(shared, "owner").where(condition).select("class", "n_shingles"))


def _with_shared_heads(documents: DataFrame, described: DataFrame, common: np.ndarray, total: int,
                       settled: np.ndarray | None = None) -> DataFrame:
    """``class, n_shingles`` of the documents that share enough of their smallest shingles to have a partner.

    All but 11/16 of a set are compared.  What two linked sets share is 12/16 of the
    larger one or more, so at least 1/16 of it is among the compared ones of both.
    Classes in the filter ``settled`` are compared with, but not returned.
    """
    buckets = max(8, total * (16 - LEFT_OUT) // 16 // TOKENS_PER_BUCKET)
    dealt = map_batches(documents.select("text"), _deal_heads(common, buckets, settled), _HEADS)
    return _owners(described, map_groups(dealt, "bucket", _count_heads(buckets), _SHARED), f"16 * shared >= {12 - LEFT_OUT} * n_shingles")


def _filter_bits(classes: int) -> int:
    """The bits of a filter for so many classes, a power of two."""
    return min(FILTER_BITS, max(1 << 15, 1 << (BITS_PER_CLASS * classes).bit_length()))


def _class_filter(classes: DataFrame, size: int) -> np.ndarray:
    """A bit for every remainder of a class by ``size``, eight to a byte."""
    bit = F.pmod("class", F.lit(size)) + 1
    pieces = (classes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow())
    bits = np.zeros((size >> 15, 1 << 12), dtype=np.uint8)
    for piece, own in zip(pieces["piece"].to_pylist(), pieces["bits"].to_pylist()):
        bits[piece - 1] = np.frombuffer(own, dtype=np.uint8)
    return bits.ravel()


def _post(common: np.ndarray, buckets: int, wanted: np.ndarray):
    """Deal the shingles of the wanted classes to buckets: common ones by class, the others by shingle."""
    def post(batches):
        for batch in _parts(batches, 0):
            chosen, sets = _distinct(batch)
            kept = np.flatnonzero(_marked(chosen, wanted))
            chosen, sets = chosen[kept], [sets[i] for i in kept]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            owner = np.repeat(np.arange(len(sets)), sizes)
            tokens = np.concatenate(sets or [_NONE])
            known = _among(tokens, common)
            by = np.where(known, mix(chosen.astype(np.uint64))[owner], mix(tokens)) % np.uint64(buckets)
            yield _postings(by, owner, np.where(known, tokens | _COMMON, tokens), None, chosen, sizes)
    return post


def _share(buckets: int):
    """Keep the shingles that two classes or more have, with their number, dealt to buckets by class."""
    def share(table: pa.Table) -> pa.Table:
        classes, sizes, tokens, _ = _read_postings(table)
        order = np.lexsort((classes, tokens))
        classes, sizes, tokens = classes[order], sizes[order], tokens[order]
        new = np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (classes[1:] != classes[:-1])])[:len(tokens)]
        classes, sizes, tokens = classes[new], sizes[new], tokens[new]
        _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        counts = np.where(tokens >= _COMMON, 65535, np.minimum(counts[inverse], 65534)) if len(tokens) else tokens
        shared = counts > 1
        known, owner = np.unique(classes[shared], return_inverse=True)
        own_sizes = np.zeros(len(known), dtype=np.int64)
        own_sizes[owner] = sizes[shared]
        by = mix(known.astype(np.uint64)) % np.uint64(buckets)
        return pa.Table.from_batches([_postings(by[owner], owner, tokens[shared] & _TOKEN, counts[shared], known, own_sizes)])
    return share


def _assemble(table: pa.Table) -> pa.Table:
    """Classes that share enough shingles to have a partner, with these, rarest first."""
    classes, sizes, tokens, counts = _read_postings(table)
    order = np.lexsort((tokens, counts, classes))
    classes, sizes, tokens, counts = classes[order], sizes[order], tokens[order].astype(np.int64), counts[order]
    edges = np.flatnonzero(np.concatenate([[True], classes[1:] != classes[:-1], [True]])) if len(classes) else np.zeros(1, int)
    kept = [(a, b) for a, b in zip(edges.tolist(), edges[1:].tolist()) if b - a >= _least_overlap(int(sizes[a]))]
    # The lists that a scan would read: those of the first tokens, up to one more than a partner may lack.
    scans = [int(counts[a:a + max(0, b - a - _least_overlap(int(sizes[a])) + 1)].sum()) for a, b in kept]
    starts = [a for a, _ in kept]
    return pa.table({"class": pa.array(classes[starts]), "size": pa.array(sizes[starts]),
                     "tokens": pa.array([tokens[a:b] for a, b in kept], pa.list_(pa.int64())),
                     "scan": pa.array(scans, pa.int64())})


def _enumeration(size: int) -> list[tuple[int, int]]:
    """``(partner size, subset size)`` for every size that a small set's partner may have."""
    return [(b, overlap_needed(size, b)) for b in range(_least_overlap(size), 100 * size // PERCENT + 1)]


def size_boundary(costs: dict[int, tuple[int, int]]) -> int:
    """The largest size up to which enumerating subsets costs no more than scanning lists.

    ``costs`` has the number of sets of each size and the entries in their lists.
    """
    boundary = 0
    for size in range(1, LARGEST_SMALL_SET + 1):
        sets, scan = costs.get(size, (0, 0))
        if sets * sum(comb(size, subset) for _, subset in _enumeration(size)) > scan:
            break
        boundary = size
    return boundary


def _signatures(boundary: int):
    """What linked sets share: subsets of small sets, rare shingles of large ones and those close to them."""
    def sign(batches):
        for batch in batches:
            owners, found = [], []
            for i, (size, tokens) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2))):
                tokens = tokens.values.to_numpy().astype(np.uint64)
                own = []
                if size <= boundary:
                    for partner, subset in _enumeration(size):
                        kind = np.uint64(min(size, partner) * 1000 + max(size, partner))
                        own += [mix(mix(np.array(c, dtype=np.uint64)).sum(keepdims=True) + kind)
                                for c in combinations(np.sort(tokens).tolist(), subset)]
                if size > boundary or 100 * size >= PERCENT * (boundary + 1):
                    own.append(mix(tokens[:max(0, len(tokens) - _least_overlap(size) + 1)]))
                found += own
                owners.append(np.full(sum(map(len, own)), i))
            owner = np.concatenate(owners or [np.zeros(0, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found or [_NONE]).astype(np.int64)),
                                              batch.column(0).take(pa.array(owner, pa.int64()))], names=["signature", "class"])
    return sign


def spanning_links(sizes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever the links of these sets connect, at most one for each set.

    Each set reached so far scans the lists of its shingles for sets not reached yet.
    """
    lengths = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), lengths)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    waiting = np.ones(len(sets), dtype=bool)
    links: list[tuple[int, int]] = []
    listed = 0
    for first in range(len(sets)):
        queue = [first] if waiting[first] else []
        waiting[first] = False
        while queue:
            if not waiting.any():
                return links
            if 2 * waiting.sum() < listed or not listed:  # forget the sets that were reached meanwhile
                listed = int(waiting.sum())
                kept = np.flatnonzero(waiting[owner])
                kept = kept[np.argsort(tokens[kept], kind="stable")]
                posted = owner[kept]
                edges = np.searchsorted(tokens[kept], np.arange(tokens.max() + 2))
            at = queue.pop()
            own = tokens[bounds[at]:bounds[at + 1]]
            counts = edges[own + 1] - edges[own]
            offsets = np.repeat(edges[own] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
            shared = np.bincount(posted[offsets + np.arange(len(offsets))], minlength=len(sets))
            near = np.flatnonzero(waiting & (shared > 0) & (100 * shared >= PERCENT * (sizes + sizes[at] - shared)))
            waiting[near] = False
            links += [(at, int(i)) for i in near]
            queue += near.tolist()
    return links


def _link(table: pa.Table) -> pa.Table:
    """Check the groups of one task; see :func:`spanning_links`."""
    table = table.sort_by([("group", "ascending"), ("class", "ascending")])
    group, classes = table["group"].to_numpy(), table["class"].to_numpy()
    tokens = table["tokens"].combine_chunks()
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    a, b = [], []
    for start, end in zip(edges.tolist(), edges[1:].tolist()):
        sets = [tokens[i].values.to_numpy() for i in range(start, end)]
        for one, other in spanning_links(table["size"].to_numpy()[start:end], sets):
            a.append(classes[start + one])
            b.append(classes[start + other])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _candidates(documents: DataFrame, described: DataFrame) -> DataFrame:
    """``class, size, tokens, scan`` of the classes that may have a partner."""
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    common = (described.select(F.explode("common").alias("token")).groupBy("token").count()
              .orderBy(F.desc("count"), "token").limit(MOST_COMMON).select("token").toArrow()["token"].to_numpy())
    common = np.sort(common.astype(np.uint64))
    # One size for both filters: a class that only looks settled then looks wanted too.
    bits = _filter_bits(described.count())
    near = materialize(_with_shared_smallest(described, common))
    settled = _class_filter(near, bits)
    sharing = near.unionByName(materialize(_with_shared_heads(documents, described, common, total, settled)))
    rows, wanted = sharing.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    by_chance = (total - wanted) * min(rows, bits) // bits
    buckets = max(8, (wanted + by_chance) // TOKENS_PER_BUCKET)
    posted = map_batches(documents.select("text"), _post(common, buckets, _class_filter(sharing, bits)), _POSTINGS)
    shared = map_groups(posted, "bucket", _share(buckets), _POSTINGS)
    return map_groups(shared, "bucket", _assemble, "class long, size long, tokens array<long>, scan long")


def _grouped(candidates: DataFrame) -> DataFrame:
    """The candidates with a ``group``, the connected component of what meets in a list."""
    costs = {r["size"]: (r["sets"], r["scan"]) for r in candidates.where(F.col("size") <= LARGEST_SMALL_SET)
             .groupBy("size").agg(F.count(F.lit(1)).alias("sets"), F.sum("scan").alias("scan")).collect()}
    signed = map_batches(candidates.select("class", "size", "tokens"), _signatures(size_boundary(costs)),
                         "signature long, class long").repartition("signature")
    roots = signed.groupBy("signature").agg(F.min("class").alias("root"))
    met = signed.join(roots, "signature").where("class != root").select(F.col("class").alias("a"), F.col("root").alias("b"))
    return candidates.join(edge_components(met, materialize).withColumnsRenamed({"node": "class", "component": "group"}), "class")


def _links(grouped: DataFrame, buckets: int) -> DataFrame:
    """A spanning forest of the links within groups, as ``a, b``.

    A group of up to ``BLOCK`` members is one task's work.  Of a larger one, each
    block of members is first compared within itself and with a few pivots, which
    joins all but its outliers; these are then compared with every block.
    """
    counted = grouped.join(grouped.groupBy("group").agg(F.count(F.lit(1)).alias("members")), "group")
    blocks = F.ceil(F.col("members") / BLOCK)
    rows = materialize(counted.withColumn("block", F.pmod(F.xxhash64("class"), blocks))
                       .select("group", "class", "size", "tokens", "members", "block"))
    small = rows.where(F.col("members") <= BLOCK).withColumn("task", F.pmod(F.xxhash64("group"), F.lit(buckets)))
    first = small.select("task", "group", "class", "size", "tokens")
    large = rows.where(F.col("members") > BLOCK)
    if large.isEmpty():
        return map_groups(first, "task", _link, "a long, b long")

    every = F.explode(F.sequence(F.lit(0), F.ceil(F.col("members") / BLOCK) - 1))
    pivots = (large.where(F.pmod(F.xxhash64("class", F.lit(1)), F.col("members")) < PIVOTS)
              .withColumn("home", F.col("block")).withColumn("block", every).where("block != home").drop("home"))
    task = F.xxhash64("group", "block")
    inner = large.unionByName(pivots).withColumn("task", task).select(*first.columns)
    links = materialize(map_groups(first.unionByName(inner), "task", _link, "a long, b long"))
    part = edge_components(links, materialize).withColumnRenamed("node", "class")
    labelled = large.join(part, "class", "left").withColumn("component", F.coalesce("component", "class"))
    sizes = labelled.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("group").agg(F.max(F.struct("n", "component"))["component"].alias("main"))
    outliers = labelled.join(main, "group").where("component != main").withColumn(
        "chunk", F.pmod(F.xxhash64("class", F.lit(2)), F.ceil(F.col("members") / BLOCK)))
    chunks = outliers.groupBy("group").agg(F.collect_set("chunk").alias("chunks"))
    probed = (outliers.withColumn("block", every).select("group", "class", "size", "tokens", "block", "chunk")
              .unionByName(large.join(chunks, "group").withColumn("chunk", F.explode("chunks"))
                           .select("group", "class", "size", "tokens", "block", "chunk")).distinct())
    last = probed.withColumn("task", F.xxhash64("group", "block", "chunk")).select(*first.columns)
    return links.unionByName(map_groups(last, "task", _link, "a long, b long"))


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``documents`` (``doc_id``, ``text``).

    Two documents link if their sets of lower-case five-word shingles have a
    Jaccard similarity of 0.75 or more; ``component_id`` is the smallest ``doc_id``
    that links lead to, itself included.  Null texts and those without a word have
    no shingle and stay alone.  Repeated rows give repeated rows; an empty table
    gives an empty result.
    """
    described = materialize(map_batches(documents.select("doc_id", "text"), _describe,
                                        "doc_id long, class long, n_shingles long, common array<long>, smallest array<long>"))
    candidates = materialize(_candidates(documents, described))
    buckets = max(8, candidates.count() // BLOCK * 4)
    parts = edge_components(_links(_grouped(candidates), buckets), materialize)
    placed = (described.drop("common", "smallest").join(parts.withColumnRenamed("node", "class"), "class", "left")
              .withColumn("part", F.when(F.col("n_shingles") > 0, F.coalesce("component", "class"))))
    smallest = placed.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each component, the one that is stored first.

    Rows count each, whatever their ``doc_id``: of repeated rows one stays, and rows
    with a null id stay unless they are copies.  So do all rows without a word.
    ``documents`` is read several times, with its rows in the same place: pass a stored table.
    """
    numbered = documents.withColumn("__row", F.monotonically_increasing_id())
    kept = near_duplicate_components(numbered.select(F.col("__row").alias("doc_id"), "text")).where("doc_id = component_id")
    return numbered.join(kept.select(F.col("doc_id").alias("__row")), "__row", "left_semi").drop("__row")
