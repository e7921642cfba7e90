"""The corpus operators applied to a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onboardkit.llm import (
    byte_pairs, disclosure, jaccard_join, language_id, mixing, packing, passage_dedup, quality_rules, secret_scan,
    token_alignment, toxicity, vector_join)
from onboardkit.llm.scratch import Scratch

#: Token shares of languages in the training mix.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file, by default the one for packing, in ``folder`` or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_copy_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its links to near copies of the same label."""
    return vector_join.link_vectors(read_table(spark, sf_dir, "embeddings"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    return quality_rules.quality_report(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's credentials, and how many of them look live."""
    return secret_scan.scan_secrets(read_table(spark, sf_dir, "documents"))


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document is to occur for the languages to reach their token shares."""
    return mixing.document_rates(read_table(spark, sf_dir, "documents"), LANGUAGE_WEIGHTS)


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return jaccard_join.link_components(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every place of every passage that occurs in more than one document."""
    return passage_dedup.repeated_passages(read_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score."""
    return toxicity.score_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's personal data and the words that reveal it."""
    return disclosure.scan_personal(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's predicted language."""
    return language_id.identify_language(read_table(spark, sf_dir, "documents"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual its matches are."""
    scratch = Scratch(spark, "aligned-tokens")
    aligned, counts = token_alignment.summarise(
        read_table(spark, sf_dir, "documents"), tokenizer_file(name="byte_bpe_50k.json"),
        tokenizer_file(name="piece_bpe_32k.model"), scratch)
    return token_alignment.score_links(aligned, counts, scratch).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file(name="byte_bpe_50k.tiktoken")
    tokens = byte_pairs.decode(byte_pairs.encode(read_table(spark, sf_dir, "documents"), ranks), ranks)
    listing = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listing, 256).alias("ids_sha256"),
                         F.sha2("data", 256).alias("decoded_sha256"))
