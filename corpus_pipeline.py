"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes all documents that the one before kept.  Its result is written as
Parquet to the cluster's shared folder and read again, so a lost executor costs no
more than the running stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.language_id import keep_identified
from shoplake.llm.mixing import apply_mix
from shoplake.llm.near_duplicates import drop_near_duplicates
from shoplake.llm.packing import pack_documents
from shoplake.llm.pii import mask_documents
from shoplake.session import shared_dir
from shoplake.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose text is in no language."""
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask emails, addresses, cards, phone numbers and bank accounts."""
    return mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop or repeat documents so that sources have their target shares of words."""
    return apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("identify languages", identify_languages),
    ("remove near duplicates", remove_near_duplicates),
    ("mask personal data", mask_personal_data),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on table ``documents``; the packed pieces."""
    docs = read_table(spark, source_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
