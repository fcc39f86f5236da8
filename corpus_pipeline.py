"""Corpus preparation from raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.llm.decontamination import benchmark_leaks
from stratum.llm.near_duplicates import near_duplicate_groups
from stratum.llm.packing import VOCABULARY, pack_documents
from stratum.llm.repeated_passages import remove_repeats
from stratum.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score
from stratum.session import read_source, work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = fit_toxicity(docs, read_source(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(model, F.col("text")) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; emptied ones go."""
    return remove_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = benchmark_leaks(docs, read_source(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all remaining documents in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = work_folder(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
