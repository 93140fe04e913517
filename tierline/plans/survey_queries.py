"""Survey queries over a folder of input tables; each takes ``(spark, data_dir)``.

``data_dir`` holds ``survey_responses.parquet`` (typed survey rows with their file name,
line number and arrival time) and ``survey_csv_lines.parquet`` (the same kind of exports
as raw CSV text lines). Queries that run the job write their layers into a fresh folder
under the shared work folder (``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tierline.operators import features, profile, quality, stats
from tierline.plans import job, layers, replay
from tierline.presets.survey import (
    AGE_BINS,
    BMI_BINS,
    CAFFEINE_BINS,
    FILE_ORDER,
    SURVEY,
    SURVEY_SCHEMA,
)
from tierline.functions.bins import bin_column
from tierline.sources import csv_text, storage, tables

RESPONSES = "survey_responses"
CSV_LINES = "survey_csv_lines"


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows as delivered, in the declared column order."""
    return layers.conform(tables.read_table(spark, data_dir, RESPONSES))


def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows as a plan (not stored): NaN as NULL, lineage stamped."""
    return layers.bronze(responses(spark, data_dir))


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.flag(bronze_rows(spark, data_dir))


def valid_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver(bronze_rows(spark, data_dir))[0]


def _store(spark: SparkSession, label: str) -> job.Store:
    return job.Store(storage.new_run_dir(spark, label))


def _parquet_source(spark: SparkSession, data_dir: str) -> str:
    return tables.table_path(data_dir, RESPONSES)


# ---- layer jobs -------------------------------------------------------------------------


def survey_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Bronze from the survey rows and return the stored table."""
    store = _store(spark, "bronze")
    job.run(spark, _parquet_source(spark, data_dir), store, layer="bronze")
    return tables.read_parquet(spark, store.bronze)


def survey_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Bronze, then Silver; return the stored valid Silver table."""
    store = _store(spark, "silver")
    job.run(spark, _parquet_source(spark, data_dir), store, layer="bronze")
    job.run(spark, _parquet_source(spark, data_dir), store, layer="silver")
    return tables.read_parquet(spark, store.silver)


def valid_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Bronze and Silver; return the stored quarantine table."""
    store = _store(spark, "split")
    job.run(spark, _parquet_source(spark, data_dir), store, layer="bronze")
    job.run(spark, _parquet_source(spark, data_dir), store, layer="silver")
    return tables.read_parquet(spark, store.quarantine)


def survey_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Bronze and Silver, then give repaired quarantined rows a second chance; list what became of them."""
    store = _store(spark, "replayed")
    job.run(spark, _parquet_source(spark, data_dir), store, layer="bronze")
    job.run(spark, _parquet_source(spark, data_dir), store, layer="silver")
    return replay.replay_quarantine(spark, store)


def survey_combined_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid Silver table from typed rows and CSV text exports together.

    Where rows of both deliveries are equally late, that of the CSV exports survives.
    """
    store = _store(spark, "combined")
    batch_id, at = job.ingest_batch()
    deliveries = (responses(spark, data_dir), survey_csv_scan(spark, data_dir))
    stamped = [layers.bronze(rows, batch_id=batch_id, ingested_at=at).withColumn("_delivery", F.lit(k)) for k, rows in enumerate(deliveries)]
    tables.write_parquet(stamped[0].unionByName(stamped[1]), store.bronze)
    counts = job.run_silver(spark, store, replace(SURVEY, latest_order=(*SURVEY.latest_order, "_delivery")))
    job.log.info("Combined Silver: %(rows_in)s rows in, %(rows_valid)s valid, %(rows_quarantined)s quarantined", counts)
    return tables.read_parquet(spark, store.silver).drop("_delivery")


def survey_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers and list the Gold reports written, with their row counts."""
    store = _store(spark, "gold")
    summary = job.run(spark, _parquet_source(spark, data_dir), store)
    rows = [(name, count) for name, count in summary["layers"]["gold"].items()]
    return spark.createDataFrame(rows, "dataset string, rows bigint")


def survey_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full run; returns its summary as recorded in the ledger."""
    store = _store(spark, "full")
    return job.summary_frame(spark, job.run(spark, _parquet_source(spark, data_dir), store))


def survey_layer_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, Silver and Gold as three one-layer runs; returns the Gold run's summary."""
    store = _store(spark, "rerun")
    source = _parquet_source(spark, data_dir)
    job.run(spark, source, store, layer="bronze")
    job.run(spark, source, store, layer="silver")
    return job.summary_frame(spark, job.run(spark, source, store, layer="gold"))


def survey_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dry run: check the source, write no layer, record a dry-run summary."""
    store = _store(spark, "dry")
    return job.summary_frame(spark, job.run(spark, _parquet_source(spark, data_dir), store, dry_run=True))


def survey_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed survey rows from CSV text exports, bound by header name."""
    return csv_text.scan_csv_lines(tables.read_table(spark, data_dir, CSV_LINES), SURVEY_SCHEMA)


def survey_csv_unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of CSV text exports that are lost because they hold text where a number belongs."""
    return csv_text.unreadable_cells(tables.read_table(spark, data_dir, CSV_LINES), SURVEY_SCHEMA)


def _read_csv_source(spark: SparkSession, path: str) -> DataFrame:
    return csv_text.scan_csv_lines(spark.read.parquet(path), SURVEY_SCHEMA)


def survey_csv_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Bronze from CSV text exports and return the stored table."""
    store = _store(spark, "csv-bronze")
    job.run(spark, tables.table_path(data_dir, CSV_LINES), store, layer="bronze", read_source=_read_csv_source)
    return tables.read_parquet(spark, store.bronze)


# ---- validation ---------------------------------------------------------------------------


def validate_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagged_rows(spark, data_dir)


def range_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = responses(spark, data_dir)
    return rows.select(
        "file_name", "line_no", "person_id", quality.failing_columns(quality.range_rules(SURVEY.rules)).alias("out_of_range")
    )


def allowed_set_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = responses(spark, data_dir)
    return rows.select(
        "file_name", "line_no", "person_id", quality.failing_columns(quality.set_rules(SURVEY.rules)).alias("invalid_value")
    )


def null_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tables.read_table(spark, data_dir, RESPONSES, ["person_id", "file_name", "line_no", "received_at"])
    return rows.filter(F.col("person_id").isNull()).select("file_name", "line_no", "received_at")


def keep_latest_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tables.read_table(spark, data_dir, RESPONSES, ["person_id", "file_name", "line_no", "received_at"])
    return quality.keep_latest_ids(rows, ["person_id"], SURVEY.latest_order).select(
        "person_id", "file_name", "line_no", "received_at"
    )


def reason_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(flagged_rows(spark, data_dir), quality.REASON, "reason", "rows")


def validation_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.validation_tally(flagged_rows(spark, data_dir), SURVEY.key, SURVEY.latest_order)


def flagged_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.flagged_sample(
        flagged_rows(spark, data_dir), FILE_ORDER, ["file_name", "line_no", "person_id", "age", "bmi", quality.REASON]
    )


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rule_failures(bronze_rows(spark, data_dir), SURVEY.rules)


def quarantine_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.flagged_share_by(flagged_rows(spark, data_dir), "file_name", carry=["received_at"]).select(
        "file_name", "received_at", "rows", "flagged_rows", "flagged_share"
    )


def dedup_displaced_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.displaced_valid(flagged_rows(spark, data_dir), SURVEY.key, SURVEY.latest_order, ["file_name", "line_no"])


# ---- enrichment ---------------------------------------------------------------------------


def bmi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tables.read_table(spark, data_dir, RESPONSES, ["file_name", "line_no", "bmi"])
    return rows.select("file_name", "line_no", "bmi", bin_column("bmi", BMI_BINS).alias("bmi_category"))


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tables.read_table(spark, data_dir, RESPONSES, ["file_name", "line_no", "age"])
    return rows.select("file_name", "line_no", "age", bin_column("age", AGE_BINS).alias("age_group"))


def sleep_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tables.read_table(spark, data_dir, RESPONSES, ["file_name", "line_no", "rem_percentage", "deep_sleep_percentage"])
    return rows.select("file_name", "line_no", features.sleep_efficiency().alias("sleep_efficiency"))


def caffeine_category(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tables.read_table(spark, data_dir, RESPONSES, ["file_name", "line_no", "caffeine_mg_before_bed"])
    return rows.select(
        "file_name",
        "line_no",
        "caffeine_mg_before_bed",
        bin_column("caffeine_mg_before_bed", CAFFEINE_BINS).alias("caffeine_category"),
    )


# ---- gold reports -------------------------------------------------------------------------


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.correlation_pairs(valid_silver(spark, data_dir)).select(
        "variable_1", "variable_2", "correlation", "abs_correlation"
    )


def strongest_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.gold_correlation_matrix(valid_silver(spark, data_dir))


def strongest_pairs_top(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = layers.correlation_pairs(valid_silver(spark, data_dir))
    return stats.top_pairs(pairs, SURVEY.correlation_min_abs, 5)


def lifestyle_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.gold_lifestyle_impact(valid_silver(spark, data_dir))


def risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.gold_risk_profiles(valid_silver(spark, data_dir))


LIFESTYLE_REPORT_SCHEMA = StructType(
    [
        StructField("lifestyle_factor", StringType()),
        StructField("factor_level", StringType()),
        StructField("avg_sleep_quality", DoubleType()),
        StructField("avg_sleep_duration", DoubleType()),
        StructField("avg_cognitive_score", DoubleType()),
        StructField("sample_count", LongType()),
    ]
)


def gold_report_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job, then read the written lifestyle report back as a typed table."""
    store = _store(spark, "readback")
    job.run(spark, _parquet_source(spark, data_dir), store)
    return tables.read_csv_report(spark, store.gold("gold_lifestyle_impact"), LIFESTYLE_REPORT_SCHEMA)


CORRELATION_REPORT_SCHEMA = StructType(
    [
        StructField("variable_1", StringType()),
        StructField("variable_2", StringType()),
        StructField("correlation", DoubleType()),
        StructField("abs_correlation", DoubleType()),
    ]
)


def gold_correlation_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job, then read the written correlation report back and compare its text with what was written."""
    store = _store(spark, "readback")
    job.run(spark, _parquet_source(spark, data_dir), store)
    report = tables.read_csv_report(spark, store.gold("gold_correlation_matrix"), CORRELATION_REPORT_SCHEMA)
    written = layers.gold_correlation_matrix(tables.read_parquet(spark, store.silver))
    tables.require_same_text(written, report)
    return report


# ---- profiling ----------------------------------------------------------------------------


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview(responses(spark, data_dir), FILE_ORDER, 5)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.schema_profile(responses(spark, data_dir))


def _survey_numeric(df: DataFrame) -> list[str]:
    return profile.numeric_columns(df, [f.name for f in SURVEY_SCHEMA.fields])


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = responses(spark, data_dir)
    return profile.describe(rows, _survey_numeric(rows))


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = responses(spark, data_dir)
    return profile.describe(rows, _survey_numeric(rows), approx=True)
