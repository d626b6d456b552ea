"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.decontaminate import find_contaminated
from ratewise.llm.exact_dedup import exact_dedup
from ratewise.llm.inputs import bounded_broadcast, read, tokenizer_file
from ratewise.llm.near_dedup import near_dedup
from ratewise.llm.packing import pack_documents
from ratewise.llm.quality import fit_quality, quality_score
from ratewise.operators.materialize import checkpoint_dir, keep

MIN_QUALITY = 0.3


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the documents whose doc_id is in ``dropped``; rows without an id stay."""
    return docs.join(bounded_broadcast(keep(dropped.select("doc_id"))), "doc_id", "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, read(spark, sf_dir, "labels"))
    return docs.filter(quality_score(F.col("text"), model) >= MIN_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return without(docs, exact_dedup(docs).filter("doc_id != keep_id"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without(docs, near_dedup(docs).filter("NOT kept"))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    return without(docs, find_contaminated(docs, read(spark, sf_dir, "benchmark")).filter("contaminated"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("benchmark text", uncontaminated_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each reads what the one before it wrote."""
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
