"""From raw documents to packed training sequences, in stages that are each written and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodline.llm.decontamination import drop_benchmark_passages
from floodline.llm.language import keep_known_languages
from floodline.llm.near_duplicates import drop_near_duplicates
from floodline.llm.packing import pack_tokens, tokenize
from floodline.llm.pseudonyms import pseudonymize
from floodline.llm.queries import pseudonym_key
from floodline.llm.tables import corpus_table, prepare, written


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    return keep_known_languages(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark table."""
    return drop_benchmark_passages(docs, corpus_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    prepare(spark)
    return pseudonymize(docs, pseudonym_key(spark))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens out in sequences: every piece's token ids with its place."""
    return pack_tokens(tokenize(docs))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("decontamination", without_benchmarks),
    ("pseudonyms", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
