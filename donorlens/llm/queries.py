"""Corpus jobs: each reads a folder's ``documents`` or ``pages`` and runs one operator over all rows."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import (
    language_id, packing, quality_forest, repeated_bytes, secret_scan, simhash_dedup, source_mixing,
    token_alignment, token_counts, warc,
)
from donorlens.session import checkpoint_root

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
HELD_OUT_PART = 2


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, chosen by id, is held out from training."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == HELD_OUT_PART
    network = language_id.train_network(docs.where(~held_out))
    return language_id.identify_languages(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"), tokenizer_file(PIECE_MODEL, tokenizer_dir))


def mixed_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix with weights 5, 2, 1 takes of every document."""
    return source_mixing.mix_sources(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule counts and quality verdict of every document."""
    return quality_forest.judge_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the session's shared folder and read them back by their index."""
    root = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    index = warc.write_archives(_table(spark, sf_dir, "pages"), root)
    return warc.resolve_revisits(warc.read_records(index, root))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts, digest and spans."""
    docs = _table(spark, sf_dir, "documents")
    return secret_scan.scan_secrets(docs, secret_scan.secret_models(docs))


def aligned_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common those matches are."""
    return token_alignment.align_tokens(_table(spark, sf_dir, "documents"), tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
                                        tokenizer_file(PIECE_MODEL, tokenizer_dir))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that occur more than once are gone."""
    kept = repeated_bytes.remove_repeats(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
