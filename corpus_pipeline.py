"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as Parquet and read again, so a
stage that fails can start from there.  All but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import language_id, packing, secret_scan, simhash_dedup, source_mixing
from donorlens.llm.queries import BYTE_TOKENIZER, tokenizer_file
from donorlens.session import checkpoint_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language of the labelled ones; without labels, keep all."""
    network = language_id.train_network(docs)
    return docs.where(language_id.recognised(network, F.col("text"))) if network.languages else docs


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a secret."""
    return docs.where(~secret_scan.has_secret(F.col("text"), secret_scan.secret_models(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words."""
    return source_mixing.apply_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("secrets", drop_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; results go to a new folder in the session's shared one."""
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
