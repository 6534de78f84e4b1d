"""The operators applied to the tables of a folder, with production settings.

Every job takes ``(spark, folder)``, where the folder holds ``<table>.parquet``,
and returns one row per document.  Spans, texts and sketches are condensed to
digests here; the operators themselves return them in full.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litcrawl.llm import bpe, language, mixing, pii, quality, repetition, sentence_pieces, shards, \
    shingle_join, version_sketch
from litcrawl.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 8 shards by its id, and in one of 9 to show what growing moves."""
    records = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return shards.assign_shards(records, "doc_id", [1.0] * 8).withColumn(
        "grown_shard", shards.rendezvous_shard("doc_id", [1.0] * 9))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Take words of every source towards its weighted share of 150% of all words."""
    return mixing.mix_sources(_table(spark, folder, "documents")).drop("runs")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the personal data of every document."""
    base = ("email", "ip", "card", "phone")
    found = pii.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))

    def label(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    return found.select(
        "doc_id", *[F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == kind), False)).cast("long")
                    .alias(f"n_{kind}") for kind in base],
        F.sha2(F.array_join(F.transform(F.filter("spans", lambda s: s["kind"].isin(*base)), label), ","), 256)
        .alias("base_sha256"),
        F.array_join(F.transform("spans", label), ",").alias("spans"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words, symbols and repeats of every document and decide whether to keep it."""
    return repetition.judge_repetition(_table(spark, folder, "documents").select("doc_id", "text"))


def _fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id in decimal digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document by a model of two thirds of them; fold 1 is held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(documents.where(_fold(3) != 1))
    return language.identify(documents.select("doc_id", (_fold(3) == 1).alias("held_out"), "text"), model).drop("text")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of the labels outside fold 0, which is held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "quality").where(_fold(5) != 0)
    model = quality.train(documents, labels)
    scored = quality.score(documents.select("doc_id", (_fold(5) == 0).alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary, and decode the ids again."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode(documents, bpe.rank_file(), decoded="decoded").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the SentencePiece vocabulary of ``TOKENIZER_DIR``, and decode the ids again."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return sentence_pieces.encode(documents, model, decoded="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by links between nearly equal sets of five-word shingles."""
    return shingle_join.near_duplicate_components(_table(spark, folder, "documents"))


def version_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare it with that and the next document.

    The edit replaces the last quarter of a text by the start of the next one.  Null
    texts count as empty ones; repeated rows and those without an id all get a result.
    """
    work = work_dir(spark)
    documents = version_sketch.with_next(_table(spark, folder, "documents"))
    length = F.length("text")
    edited = documents.withColumn("edited", F.concat(
        F.left("text", (length - F.floor(length / 4)).cast("int")), "next_head"))
    stored = f"{work}/versions-{uuid.uuid4().hex}"
    edited.select(
        F.monotonically_increasing_id().alias("key"), "doc_id", length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        version_sketch.paragraph_digests("text").alias("own"), version_sketch.paragraph_digests("edited").alias("edited"),
        F.col("next_digests").alias("next")).write.parquet(stored)
    versions = spark.read.parquet(stored)
    pairs = versions.select("key", F.col("own").alias("left"), F.explode(F.array(
        F.struct(F.lit("edited").alias("part"), F.col("edited").alias("right")),
        F.struct(F.lit("next").alias("part"), F.col("next").alias("right")))).alias("other")).select(
        "key", "other.part", "left", "other.right")
    like = version_sketch.likeness(pairs).groupBy("key").agg(
        F.max(F.when(F.col("part") == "edited", F.col("likeness"))).alias("near_edited"),
        F.max(F.when(F.col("part") == "next", F.col("likeness"))).alias("near_next"))
    return versions.join(like, "key").select(
        "doc_id", "n_chars", "edited_sha256", version_sketch.fingerprint("own").alias("fingerprint"),
        version_sketch.fingerprint("edited").alias("edited_fingerprint"), "near_edited", "near_next")
