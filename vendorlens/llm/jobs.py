"""Corpus jobs over a folder of tables, with the settings used in production.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label)
as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.llm import (byte_pairs, decontamination, language_model, licences, near_duplicates, packing, quality,
                            quality_rules, token_totals, toxicity, url_filters, vector_codes)
from vendorlens.llm.common import read_table
from vendorlens.llm.tokens import read_tokenizer
from vendorlens.session import ensure_checkpoint_dir, unique_suffix


def word_tokenizer(folder: str | None = None) -> str:
    """The lower-casing word tokenizer in ``folder``, by default that named by TOKENIZER_DIR."""
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-copies that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents")).drop("row_key")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Where benchmark items occur in documents."""
    return decontamination.contaminated_regions(read_table(spark, folder, "documents"),
                                                read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"),
                                    read_table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_scores(read_table(spark, folder, "documents"),
                                  read_table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their place in training sequences."""
    return packing.packed(read_table(spark, folder, "documents"), word_tokenizer())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return language_model.sequence_scores(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document with the verdict on it and its source."""
    return quality_rules.judged_by_source(read_table(spark, folder, "documents"))


def token_totals_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """A new ledger with all documents as its first batch, and its totals."""
    documents = read_table(spark, folder, "documents")
    ledger = f"{ensure_checkpoint_dir(spark)}/token-ledger-{unique_suffix()}"
    counts = token_totals.counted(documents, word_tokenizer(), "word-bpe-49k")
    token_totals.commit(ledger, "first", token_totals.inserted(counts))
    return token_totals.totals(spark, ledger)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return url_filters.judged_urls(read_table(spark, folder, "pages"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    return licences.licence_notices(read_table(spark, folder, "documents"))


def byte_pair_digests(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and the digest of the bytes decoded from them.

    Two copies of a corpus, or two versions of the encoder, can be compared
    by these without storing all ids.
    """
    ranks = byte_pairs.read_ranks(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"],
                                               "byte_bpe_50k.tiktoken"))
    tokens = byte_pairs.decoded(byte_pairs.encoded(read_table(spark, folder, "documents"), ranks), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                         F.sha2("data", 256).alias("decoded_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding in hexadecimal, with its error and that of its label."""
    codes = vector_codes.with_label_errors(vector_codes.vector_codes(read_table(spark, folder, "embeddings")))
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")
