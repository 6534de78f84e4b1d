"""Document fingerprints that tell two versions' differing paragraphs.

A document is the set of its paragraphs' digests, folded into an invertible
Bloom lookup table: three rows of cells, in each of which every digest has one
cell, that hold a count and the exclusive or of the digests and of their
checksums.  Subtracting the tables of two versions cancels what they share.  A
cell left with a single digest names it, and removing that digest from the other
rows frees further cells (Goodrich and Mitzenmacher, 2011).

A fingerprint is a small table of fixed size, enough for a few differences however
long the texts are.  Where cells remain, the pair is tried again with a larger table.

Everything here is DataFrame functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litcrawl.session import work_dir

# A paragraph is a line; a longer one is cut at the first sentence end after 96 characters, or after 256.
PARAGRAPH = r"[^\n]{1,96}[^\n.!?]{0,160}\S*"
ROWS = 3
FINGERPRINT_CELLS = 8  # in each row of the table that a fingerprint spells out
CELLS_PER_DIGEST = 1.8
PEELINGS = 9
MOST_ATTEMPTS = 12
PART_CHARS = 1 << 24  # of texts that one task sorts to find the next documents


def paragraph_digests(text: Column | str) -> Column:
    """The distinct 64-bit digests of a text's paragraphs; none for a null or empty text."""
    return F.array_distinct(F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def _cell(digest: str, row: int, cells: str, attempt: int) -> str:
    return f"CAST(pmod(xxhash64({digest}, {attempt * ROWS + row}), {cells}) AS BIGINT)"


def _places(digest: str) -> str:
    """The digest's cell in each row of a small table, whose cells are numbered through."""
    cells = [f"CAST({row * FINGERPRINT_CELLS} + {_cell(digest, row, str(FINGERPRINT_CELLS), 0)} AS INT)" for row in range(ROWS)]
    return f"array({', '.join(cells)})"


def _check(digest: str) -> str:
    return f"CAST(hash({digest}) AS BIGINT)"


def _combined(a: str, b: str, sign: str) -> str:
    """Two cells of small tables taken together."""
    return (f"named_struct('n', {a}.n {sign} {b}.n, 'digest', {a}.digest ^ {b}.digest, "
            f"'checksum', {a}.checksum ^ {b}.checksum)")


def small_table(digests: str) -> str:
    """An expression for the small table of a column's digests: an array of cells ``n, digest, checksum``."""
    entries = (f"transform({digests}, d -> named_struct('n', 1L, 'digest', d, 'checksum', {_check('d')}, "
               f"'places', {_places('d')}))")
    empty = "named_struct('n', 0L, 'digest', 0L, 'checksum', 0L)"
    # A lambda over an array of one gives its value a name, so that it is worked out once.
    return (f"transform(array({entries}), es -> transform(sequence(0, {ROWS * FINGERPRINT_CELLS - 1}), i -> aggregate("
            f"filter(es, e -> array_contains(e.places, i)), {empty}, (c, e) -> {_combined('c', 'e', '+')})))[0]")


def fingerprint(digests: str) -> Column:
    """The small table of a column's digests, each cell as hexadecimal count, digest and checksum.

    Sets that are equal have equal fingerprints, in whatever order they come.
    """
    return F.expr(f"array_join(transform({small_table(digests)}, "
                  "c -> concat_ws('.', hex(c.n), hex(c.digest), right(hex(c.checksum), 8))), '-')")


def peel_small(left: str, right: str) -> Column:
    """``cells, found``: what is left of two small tables' difference, and the digests recovered from it."""
    pure = (f"transform(filter(slice(s.cells, step % {ROWS} * {FINGERPRINT_CELLS} + 1, {FINGERPRINT_CELLS}), "
            f"c -> abs(c.n) = 1 AND c.checksum = {_check('c.digest')}), c -> named_struct("
            f"'n', c.n, 'digest', c.digest, 'checksum', c.checksum, 'places', {_places('c.digest')}))")
    without = (f"transform(s.cells, (c, i) -> aggregate(filter(freed, p -> array_contains(p.places, i)), c, "
               f"(x, p) -> {_combined('x', 'p', '-')}))")
    step = (f"transform(array({pure}), freed -> named_struct('cells', IF(size(freed) = 0, s.cells, {without}), "
            "'found', concat(s.found, freed)))[0]")
    cells = f"zip_with({left}, {right}, (x, y) -> {_combined('x', 'y', '-')})"
    none = "CAST(array() AS array<struct<n: bigint, digest: bigint, checksum: bigint, places: array<int>>>)"
    return F.expr(f"aggregate(sequence(0, {PEELINGS - 1}), named_struct('cells', {cells}, 'found', {none}), (s, step) -> {step})")


def _entry(row: str, cell: str, n: str) -> str:
    return (f"named_struct('row', {row}, 'cell', {cell}, 'n', CAST({n} AS BIGINT), 'digest', digest, "
            "'checksum', checksum)")


# Sums up the entries of every cell; cells in which all cancels are left out.
SUM_CELLS_SQL = """
SELECT key, part, cells, e.row AS row, e.cell AS cell,
       sum(e.n) AS n, bit_xor(e.digest) AS digest, bit_xor(e.checksum) AS checksum
FROM (SELECT key, part, cells, explode({entries}) AS e FROM {source})
GROUP BY key, part, cells, e.row, e.cell
HAVING n <> 0 OR digest <> 0 OR checksum <> 0
"""


def _subtracted(pairs: DataFrame, attempt: int) -> DataFrame:
    """The cells of every pair's left table minus its right one."""
    per_row = CELLS_PER_DIGEST / ROWS * 4 ** attempt
    digests = pairs.selectExpr(
        "key", "part", f"CAST((size(left) + size(right)) * {per_row}D AS INT) + 5 AS cells",
        "explode(concat(transform(left, d -> struct(d AS digest, 1 AS n)), "
        "transform(right, d -> struct(d AS digest, -1 AS n)))) AS d",
    ).selectExpr("key", "part", "cells", "d.digest", "d.n", "xxhash64(d.digest, 'check') AS checksum")
    entries = ", ".join(_entry(str(row), _cell("digest", row, "cells", attempt), "n") for row in range(ROWS))
    return pairs.sparkSession.sql(SUM_CELLS_SQL.replace("{entries}", f"array({entries})"), source=digests)


def _peel(cells: DataFrame, attempt: int) -> DataFrame:
    """Recover digests, one row of the table at a time.

    Each digest has one cell in a row, so none is recovered twice.  Recovered ones
    go to row ``ROWS``, in a cell of their own.
    """
    for step in range(PEELINGS):
        row = step % ROWS
        freed = ", ".join([_entry(str(ROWS), "digest", "n"), *(
            _entry(str(other), _cell("digest", other, "cells", attempt), "-n") for other in range(ROWS) if other != row)])
        entries = (f"IF(row = {row} AND abs(n) = 1 AND checksum = xxhash64(digest, 'check'), "
                   f"array({freed}), array({_entry('row', 'cell', 'n')}))")
        cells = cells.sparkSession.sql(SUM_CELLS_SQL.replace("{entries}", entries), source=cells)
    return cells


def differences(pairs: DataFrame) -> DataFrame:
    """``key, part, digest, side`` of the digests that only one side of a pair has.

    ``pairs`` has ``key`` and ``part``, which together name a pair, and the digest
    sets ``left`` and ``right``; ``side`` is 1 for a digest on the left and -1 for
    one on the right.  Equal sets give no row, and so do empty ones.  ``pairs`` is
    read once per attempt, so pass a stored table.

    The fingerprints of both sides are compared first, row by row; pairs that differ
    in more than these can tell go on to tables that fit their size.
    """
    spark = pairs.sparkSession
    folder = f"{work_dir(spark)}/differences-{uuid.uuid4().hex}"
    pairs.select("key", "part", peel_small(small_table("left"), small_table("right")).alias("peeled")).select(
        "key", "part", F.expr("transform(peeled.found, d -> struct(d.digest, CAST(d.n AS INT) AS side))").alias("found"), F.expr("exists(peeled.cells, c -> c.n <> 0 OR c.digest <> 0)").alias("stuck"),
    ).write.parquet(f"{folder}/small")
    small = spark.read.parquet(f"{folder}/small")
    found = small.where("NOT stuck").select("key", "part", F.inline("found"))
    left = pairs = pairs.join(small.where("stuck").select("key", "part"), ["key", "part"], "left_semi")
    for attempt in range(MOST_ATTEMPTS):
        # All cells of a pair come from one row, so after this exchange no sum needs another.
        dealt = left.repartition(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), "key")
        path = f"{folder}/{attempt}"
        peeled = _peel(_subtracted(dealt, attempt), attempt)
        peeled.select("key", "part", "row", "digest", F.col("n").cast("int").alias("side")).write.parquet(path)
        stuck = spark.read.parquet(path).where(F.col("row") < ROWS).select("key", "part").distinct()
        if stuck.isEmpty():
            break
        left = pairs.join(stuck, ["key", "part"], "left_semi")
    else:
        raise RuntimeError(f"tables of {MOST_ATTEMPTS} sizes did not separate all digests")
    for done in range(attempt + 1):
        rows = spark.read.parquet(f"{folder}/{done}")
        whole = rows
        if done < attempt:
            failed = rows.where(F.col("row") < ROWS).select("key", "part").distinct()
            whole = rows.join(failed, ["key", "part"], "left_anti")
        found = found.unionByName(whole.select("key", "part", "digest", "side"))
    return found


def likeness(pairs: DataFrame) -> DataFrame:
    """``key, part, likeness``: the share of all paragraphs that both sides have, 1 for two empty ones."""
    changed = differences(pairs).groupBy("key", "part").agg(F.count(F.lit(1)).alias("changed"))
    total, changed_n = F.size("left") + F.size("right"), F.coalesce("changed", F.lit(0))
    return (pairs.join(changed, ["key", "part"], "left").select(
        "key", "part", F.when(total == 0, 1.0).otherwise((total - changed_n) / (total + changed_n)).alias("likeness")))


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id, text, next_head, next_digests`` with each document's successor by ``doc_id``.

    ``next_head`` is the start of the next text, a quarter as long as this one at
    most; the last document's successor is the first.  A null ``doc_id`` comes first,
    rows with the same one follow each other, and a null text counts as an empty one.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    key = F.struct("doc_id", F.xxhash64(text).alias("digest"))  # rows that share it are copies
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (documents.select(key.alias("key"), F.floor(F.length(text) / 4).cast("int").alias("wanted"))
              .groupBy("key", "wanted").agg(F.count(F.lit(1)).alias("copies"))
              .repartitionByRange(partitions, "key").withColumn("range", F.spark_partition_id()).checkpoint())
    chars = 4 * (ranged.agg(F.sum(F.col("wanted") * F.col("copies"))).first()[0] or 0)
    texts = (documents.select(key.alias("key"), text.alias("text")).repartition(max(partitions, -(-chars // PART_CHARS)), "key")
             .withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))))
    me = F.struct("key", "wanted", "copies")
    lasts = ranged.groupBy("range").agg(F.max(me).alias("last"))
    over = Window.orderBy("range")
    before = lasts.select("range", F.coalesce(F.lag("last").over(over), F.last("last").over(
        over.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("earlier"))
    asked = (ranged.withColumn("asker", F.lag(me).over(Window.partitionBy("range").orderBy("key")))
             .join(before, "range").select("key", F.col("copies").alias("last_copy"), F.coalesce("asker", "earlier").alias("asker")))
    # The last copy stands for all.  An equality would become a key of the join, or limit the copies before their
    # shuffle; either way all texts would move twice.
    heads = texts.join(asked, "key").where("copy >= last_copy").select(
        F.col("asker.key").alias("key"), F.col("asker.copies").alias("copies"),
        F.left("text", F.col("asker.wanted")).alias("next_head"), paragraph_digests("text").alias("next_digests"))
    # The next document of all copies but the last is the next copy.
    last = F.col("copy") == F.col("copies")
    return texts.join(heads, "key").select(
        "key.doc_id", "text",
        F.when(last, F.col("next_head")).otherwise(F.left("text", F.floor(F.length("text") / 4).cast("int"))).alias("next_head"),
        F.when(last, F.col("next_digests")).otherwise(paragraph_digests("text")).alias("next_digests"))
