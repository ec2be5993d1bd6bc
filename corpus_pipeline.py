"""Cleaning and packing of a document table for training a language model.

Each stage takes the documents that the one before it kept. The last returns
the pieces of training sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.benchmark_leaks import benchmark_leaks
from promolift.llm.histogram_packing import packed_sequences
from promolift.llm.jaccard_groups import jaccard_groups
from promolift.llm.site_lines import drop_widespread_lines
from promolift.llm.toxicity import held_out_fold, toxicity_scores
from promolift.sinks.tables import cut_lineage, write_table
from promolift.sources.tables import broadcast_bounded

#: Less than packing uses by itself, as the stages before it leave little memory: words and bytes of text.
REMEMBERED_WORDS = 100_000
ENCODED_AT_ONCE = 1 << 19


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not among the dropped; texts are only shuffled if very many ids are."""
    ids = cut_lineage(dropped.select("doc_id").distinct())
    return docs.join(broadcast_bounded(ids), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that score 0.5 or more for toxicity. Null and empty texts stay."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity_scores(docs, labels, ~held_out_fold()).filter("toxicity < 0.5").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that many sites share, and documents that had nothing else. Null texts stay."""
    cleaned = drop_widespread_lines(docs)
    left = cleaned.filter("n_dropped_lines = 0 or trim(both ' \n\t\r' from text) <> ''")
    return left.withColumn("n_chars", F.when(F.col("n_dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates; documents without an id stay."""
    return _without(docs, jaccard_groups(docs).filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item; documents without an id stay."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _without(docs, leaks)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of up to 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_sequences(docs, path, remembered_words=REMEMBERED_WORDS, encoded_at_once=ENCODED_AT_ONCE)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
