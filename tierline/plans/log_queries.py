"""Log-viewer and ledger queries over a folder of input tables; each takes ``(spark, data_dir)``.

``data_dir`` holds ``log_lines.parquet`` (one row per physical line of the job's rotated
log files: host, log_file, line_no, line) and ``run_summaries.parquet`` (one row per
write of a run summary to a host's ledger: host, written_at, doc).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import ledger, logs
from tierline.sources import storage, tables, text_lines

LOG_LINES = "log_lines"
RUN_SUMMARIES = "run_summaries"
SEARCH_LEVEL = "error"
SEARCH_TERM = "FAILED"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse(tables.read_table(spark, data_dir, LOG_LINES))


def grouped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records with run_group and status."""
    return logs.with_status(logs.attribute(records(spark, data_dir)))


def ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.parse_entries(tables.read_table(spark, data_dir, RUN_SUMMARIES))


def current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.current(ledger_entries(spark, data_dir))


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir)


def log_run_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.attribute(records(spark, data_dir)).select("host", "log_file", "line_no", "run_group")


def log_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).select("log_file", "line_no", logs.status_of(F.col("msg")).alias("status"))


def log_run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.rollup(grouped_records(spark, data_dir))


def log_layer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.segment_counts(logs.layer_segments(logs.attribute(records(spark, data_dir))))


def log_level_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.level_stats(logs.attribute(records(spark, data_dir)))


def log_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.search(records(spark, data_dir), SEARCH_LEVEL, SEARCH_TERM)


def failed_run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.failed_errors(logs.rollup_parts(grouped_records(spark, data_dir)))


def run_summary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.lookup(log_run_rollup(spark, data_dir), ledger_entries(spark, data_dir))


def runs_overview(spark: SparkSession, lines: DataFrame, writes: DataFrame) -> DataFrame:
    """Each run's span and status, its number of layer segments and its ledger status.

    Records are attributed to their runs once and stored, as three summaries are made from them.
    """
    path = storage.new_run_dir(spark, "run-records")
    columns = ("host", "log_file", "line_no", "ts", "level", "layer", "msg", "run_group", "status")
    tables.write_parquet(logs.with_status(logs.attribute(logs.parse(lines))).select(*columns), path)
    grouped = tables.read_parquet(spark, path)
    runs = logs.rollup(grouped)
    segs = (
        logs.segment_counts(logs.layer_segments(grouped))
        .groupBy("host", "run_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("segments"))
    )
    found = ledger.lookup(runs, ledger.parse_entries(writes)).select("host", "run_id", "summary_status")
    return (
        runs.join(segs, ["host", "run_id"], "left")
        .join(found, ["host", "run_id"], "left")
        .select(
            "host",
            "run_id",
            "line_count",
            "first_ts",
            "last_ts",
            "status",
            F.coalesce(F.col("segments"), F.lit(0)).cast("bigint").alias("segments"),
            "summary_status",
        )
    )


def log_batch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview of all runs in the table of log lines."""
    return runs_overview(spark, tables.read_table(spark, data_dir, LOG_LINES), tables.read_table(spark, data_dir, RUN_SUMMARIES))


def text_log_runs(spark: SparkSession, log_dir: str, writes: DataFrame) -> DataFrame:
    """Overview of all runs in a folder of text log files, ``<host>/<file>``, beside the ledger's writes."""
    return runs_overview(spark, text_lines.log_lines(text_lines.text_rows(spark, log_dir)), writes)


def run_ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.scan(tables.read_table(spark, data_dir, RUN_SUMMARIES))


def run_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the ledger, store the current entries, and return the stored table."""
    path = f"{storage.new_run_dir(spark, 'ledger')}/current"
    tables.write_parquet(current_entries(spark, data_dir).select(*ledger.ENTRY_COLUMNS), path)
    return tables.read_parquet(spark, path)


def run_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.report(current_entries(spark, data_dir))


def run_log_ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.gaps(log_run_rollup(spark, data_dir), current_entries(spark, data_dir))


def layer_row_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.row_flow(current_entries(spark, data_dir))
