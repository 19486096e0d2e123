"""From raw documents to training windows.

``STAGES`` lists the steps in their order. Each takes the session, the documents
that the step before it left, and the folder with the other tables; all but the
last return documents with the same columns. Between steps the documents are
written to the shared work folder and read again, so that a lost executor
costs at most the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwell.llm import decontamination, language_id, packing, quality, simhash_dedup
from clickwell.llm.word_encoder import default_tokenizer
from clickwell.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text in their language."""
    return quality.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language_id.in_known_language(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.without_near_duplicates(docs, shingle=4, distance=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the remaining documents into windows of 2048 token ids."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
