"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns a table
of documents again; the last returns token sequences. A stage can be run alone:
its function takes the session, the documents and the folder with the other
tables (``labels`` is read from there).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onboardkit.llm import jaccard_join, mixing, packing, quality_rules, secret_scan
from onboardkit.llm.queries import LANGUAGE_WEIGHTS, read_table, tokenizer_file
from onboardkit.llm.scratch import Scratch


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs, read_table(spark, sf_dir, "labels"))


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return jaccard_join.keep_one_per_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put marks in place of credentials that look live; every document stays."""
    return secret_scan.redact_live(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents more or less often, so that languages reach their token shares."""
    return mixing.mix(docs, LANGUAGE_WEIGHTS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", good_documents),
    ("near copies", one_per_group),
    ("secrets", without_secrets),
    ("mixing", mixed_languages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        done = scratch.save(stage(spark, docs, sf_dir))
        scratch.drop(docs)
        docs = done
    return docs
