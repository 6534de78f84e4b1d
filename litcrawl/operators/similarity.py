"""Near-duplicate documents by MinHash with banding (locality-sensitive hashing).

Each document becomes the set of 64-bit hashes of its word 5-grams.  ``k``
MinHash values per document are computed with numpy on Arrow batches (one
vectorized pass per document), grouped into ``bands`` bands; documents sharing a band bucket are candidates,
and every candidate pair is scored by its exact Jaccard index on the hash
sets.  With 10 bands of 4 rows a pair at similarity 0.9 is a candidate with
probability above 0.9999, and only verified pairs are reported, so pairs below
the threshold never appear.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litcrawl.session import ship_package

# Multipliers and offsets of the k hash functions h_i(x) = a_i * x + b_i (mod 2^64), fixed by a seed.
_RNG = np.random.default_rng(20240229)
_A = _RNG.integers(1, 2**63, size=256, dtype=np.uint64) | np.uint64(1)
_B = _RNG.integers(0, 2**63, size=256, dtype=np.uint64)


def minhash_signature(shingles, k: int) -> list[int]:
    """The ``k`` minimum hash values of one set of 64-bit shingle hashes."""
    x = np.asarray(shingles, dtype=np.int64).view(np.uint64)
    with np.errstate(over="ignore"):
        h = x[None, :] * _A[:k, None] + _B[:k, None]
    return (h.min(axis=1) >> np.uint64(1)).astype(np.int64).tolist()


def _signature_udf(k: int):
    @F.pandas_udf("array<long>")
    def signature(sets: pd.Series) -> pd.Series:
        return sets.map(lambda s: minhash_signature(s, k))

    return signature


def shingle_sets(words: DataFrame, n: int = 5) -> DataFrame:
    """``(pmid, shingles)``: distinct hashes of each document's word ``n``-grams,
    for documents with at least ``n`` words."""
    w = Window.partitionBy("pmid").orderBy("sentence", "pos")
    nxt = [F.lead("word", i).over(w) for i in range(1, n)]
    grams = words.select("pmid", F.concat_ws("\u0001", F.col("word"), *nxt).alias("g"),
                         nxt[-1].isNotNull().alias("full"))
    return (grams.where("full").groupBy("pmid")
            .agg(F.array_sort(F.collect_set(F.xxhash64("g"))).alias("shingles")))


def minhash_bands(sets: DataFrame, bands: int = 10, rows: int = 4) -> DataFrame:
    """``(pmid, band, bucket)``: one bucket hash per band of the MinHash signature."""
    k = bands * rows
    ship_package(sets.sparkSession)
    signed = sets.select("pmid", _signature_udf(k)(F.col("shingles")).alias("sig"))
    return signed.select("pmid", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(b, F.slice(F.col("sig"), b * rows + 1, rows)))).alias("band", "bucket"))


def near_duplicates(words: DataFrame, threshold: float = 0.8, n: int = 5, bands: int = 10,
                    rows: int = 4) -> DataFrame:
    """``(pmid_a, pmid_b, similarity)`` for pairs with Jaccard index >= ``threshold``."""
    sets = shingle_sets(words, n)
    buckets = minhash_bands(sets, bands, rows)
    a = buckets.select(F.col("pmid").alias("pmid_a"), "band", "bucket")
    b = buckets.select(F.col("pmid").alias("pmid_b"), "band", "bucket")
    pairs = a.join(b, ["band", "bucket"]).where(F.col("pmid_a") < F.col("pmid_b")).select("pmid_a", "pmid_b") \
        .distinct()
    sa = sets.select(F.col("pmid").alias("pmid_a"), F.col("shingles").alias("sa"))
    sb = sets.select(F.col("pmid").alias("pmid_b"), F.col("shingles").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    sim = inter / (F.size("sa") + F.size("sb") - inter)
    return (pairs.join(sa, "pmid_a").join(sb, "pmid_b")
            .select("pmid_a", "pmid_b", sim.cast("double").alias("similarity"))
            .where(F.col("similarity") >= threshold))
