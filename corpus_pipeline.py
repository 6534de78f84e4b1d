"""Turns a table of raw documents into tokenized training data, stage by stage.

Each stage takes all that the one before kept.  Its result is written as Parquet
to the shared work folder and read again, so a lost executor costs one stage at
most, and the next stage plans with the real size of its input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcrawl.llm import bpe, language, mixing, pii, shingle_join
from litcrawl.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that fit none of the languages of the labelled ones.

    Without any label there is nothing to compare with, so all texts with a letter stay.
    """
    model = language.train(docs.select("doc_id", "text", "lang"), find_worst_fit=True)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.identify(docs, model, worst_fit=model.worst_fit).where(f"lang_pred != '{language.UNKNOWN}'").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    return pii.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words of every source towards its weighted share; what is taken twice comes twice."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``ids`` holds little-endian 32-bit token ids."""
    return bpe.encode(docs, bpe.rank_file()).selectExpr("doc_id", "lang", "source", "octet_length(ids) DIV 4 AS n_tokens", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns a row for each text of the mix."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
