"""The corpus operators with production settings, each over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import decontamination, language_id, license_scan, mixing, ngram_join, personal_data, secret_scan, token_files, url_filter
from tierline.llm.token_counts import token_count
from tierline.sources.storage import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _span_digest(found: DataFrame, spans_col: str, kinds: list[str]) -> DataFrame:
    """Per document: spans of each kind, a digest of the spans of these kinds, and all spans."""
    names = F.transform(spans_col, lambda s: s["kind"])
    counts = [(F.size(names) - F.size(F.array_remove(names, k))).cast("long").alias(f"n_{k}") for k in kinds]
    base = F.filter(spans_col, lambda s: s["rank"] < len(kinds))
    digest = F.sha2(personal_data.span_list(base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, personal_data.span_list(F.col(spans_col)).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's set size and the smallest document id among its near duplicates."""
    return ngram_join.ngram_jaccard_join(spark, _table(spark, data_dir, "documents"))


def mixed_to_target_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of each document, next to its source's size and target."""
    planned = mixing.planned_copies(spark, _table(spark, data_dir, "documents"))
    return planned.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


#: Sites to keep or leave, as host and path prefix; the longest that fits decides.
SITE_RULES = (
    url_filter.prefix_rule("block", "net/"),
    url_filter.prefix_rule("allow", "example.net/en/"),
    url_filter.prefix_rule("block", "example.com/de/"),
    url_filter.prefix_rule("allow", "org/fr/"),
)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of each page's address, with the site rule that decided, if one did."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(spark, pages, (*SITE_RULES, *url_filter.SERVICE_PAGES))
    site = F.when(F.col("judged.rule").isin([r.name for r in SITE_RULES]), F.col("judged.rule"))
    return judged.select("page_id", "judged.host", "judged.path", site.alias("rule"), "judged.verdict")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts per kind, a digest of the pattern spans, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return _span_digest(personal_data.find_personal_data(docs), "found", [k.name for k in personal_data.KINDS])


#: Short phrases that are looked for word by word, beside the license names and texts.
PHRASES = (
    license_scan.Template("cc-by", "cc by"),
    license_scan.Template("gpl", "general public license"),
    license_scan.Template("reserved", "all rights reserved"),
)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases of each document, their places, and the labels of all notices found."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = license_scan.scan_licenses(spark, docs, (*PHRASES, *license_scan.notices()))
    phrases = F.filter("licenses", lambda s: s["template"] < len(PHRASES))
    places = F.transform(phrases, lambda s: s["first"].cast("long"))
    labels = [F.array_join(F.array_sort(F.array_distinct(F.transform(s, lambda x: x["label"]))), ",") for s in (phrases, F.col("licenses"))]
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels[0].alias("base_labels"),
        labels[1].alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )


def tokenized_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read each one's place, size and checksum from them."""
    docs = _table(spark, data_dir, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(spark, docs, new_run_dir(spark, "tokens"), tokenizer)
    return token_files.read_documents(files)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of them; ``held_out`` marks the others."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    learned = language_id.sample_dictionaries(docs.filter(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), learned)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts per kind, a digest of the pattern spans, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    net = secret_scan.trained_on(secret_scan.generated_findings(), secret_scan.confirmed_findings(docs))
    return _span_digest(secret_scan.find_secrets(docs, net), "secrets", [p[0] for p in secret_scan.PATTERNS])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with how much of each is there."""
    return decontamination.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


#: Longest text, in tokens, that fits a model's context.
CONTEXT_TOKENS = 2048


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for the model's context."""
    docs = _table(spark, data_dir, "documents")
    tokens = token_count(F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
