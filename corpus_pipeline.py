"""From raw documents to packed training sequences, stage by stage.

Every stage takes all documents that the one before kept, and its result is written as
Parquet and read again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, near_duplicates, packing, quality_rules, repeated_passages
from starmart.llm.batches import stored
from starmart.llm.queries import SEQUENCE_LENGTH, failed_basics


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the basic limits or the learned quality rules reject."""
    rules = quality_rules.learn_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.keep_texts(docs, rules, failed_basics())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    An id may be NULL or have several texts, so id and text together name a document.
    """
    # NULL ids come last.
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    groups = near_duplicates.near_duplicates(docs.select(name.alias("name"), "text"), id_column="name")
    first = groups.where("name = component_id").select(F.col("name.id").alias("kept_id"), F.col("name.text_hash").alias("kept_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(first["kept_id"]) & (F.xxhash64(docs["text"]) == first["kept_hash"])
    kept = docs.join(first, same, "left_semi")
    # Repeated rows share an id and a text; one stays.
    return kept.withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur elsewhere out of the texts; characters cut in half go too."""
    cut = repeated_passages.remove_repeated(docs)
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    whole = F.size("removed") == 0
    cut = cut.withColumn("text", F.when(whole, F.col("kept").cast("string")).otherwise(text))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_passages(docs, benchmark)
    leaks = found.select(F.col("id").alias("leak_id"), F.col("text_hash").alias("leak_hash"))
    same = docs["doc_id"].eqNullSafe(leaks["leak_id"]) & (F.xxhash64(docs["text"]) == leaks["leak_hash"])
    return docs.join(leaks, same, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut into sequences of equal length."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), SEQUENCE_LENGTH)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
