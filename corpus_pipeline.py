"""Prepare a text corpus for training: five stages from raw documents to token files.

Each stage takes the documents that the one before it kept and returns those that go on, with the
same columns; the last returns the place, size and checksum of each document in the token files.
Stages are stored between steps, so a failed one is repeated alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import decontamination, language_id, mixing, ngram_join, token_files
from tierline.llm.components import stored
from tierline.sources.storage import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read like one of the labelled languages.

    Documents go when they are NULL, empty, without a letter, or equally like two languages. Without
    any label there is nothing to compare with, and all stay.
    """
    learned = language_id.sample_dictionaries(docs)
    if not learned:
        return docs
    return language_id.identify_languages(docs, learned).filter("language.accepted").drop("language")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Repeated rows of a kept document shrink to one. Rows without an id cannot be told apart and stay.
    """
    groups = stored(spark, ngram_join.ngram_jaccard_join(spark, docs).select("doc_id", "component_id"), "groups")
    others = stored(spark, groups.filter("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    repeated = stored(spark, groups.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    single = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = decontamination.find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(stored(spark, leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its share of the mix."""
    return mixing.mixed(mixing.planned_copies(spark, docs))


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and list its documents from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.read_documents(token_files.write_token_files(spark, docs, new_run_dir(spark, "tokens"), tokenizer))


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark_items),
    ("source_mix", mixed_sources),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a folder of tables, each from the stored result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
