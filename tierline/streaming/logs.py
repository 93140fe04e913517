"""Live log state: follow log lines as a stream and keep run state current.

Lines arrive as closed log files (a host's files in name order). Every micro-batch is
handled by ``LiveLogState`` in ``foreachBatch`` with the batch operators of
``operators.logs``; what order-dependent steps need from earlier batches - each host's
last run id, each run's last layer and segment number - comes from the state committed
by the previous batch, exactly as the block summaries carry it between blocks. So after
all lines have arrived, the live tables equal the batch queries over the whole input.

State per run is one small row (rollup parts, segment counts), never the run's lines, and a batch
stores the rows of the runs it touched.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tierline.operators import ledger, logs, ordered
from tierline.sources import text_lines
from tierline.streaming.state import VersionedState, matching

RUN = ("host", "run_group")
SEGMENT = (*RUN, "segment_no")

LOG_LINE_SCHEMA = StructType(
    [
        StructField("host", StringType()),
        StructField("log_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

RECORD_SCHEMA = StructType(
    [StructField(c, LongType() if c == "line_no" else StringType()) for c in logs.RECORD_COLUMNS]
)
MATCH_SCHEMA = StructType(
    [
        StructField("host", StringType()),
        StructField("log_file", StringType()),
        StructField("line_no", LongType()),
        StructField("ts", StringType()),
        StructField("msg", StringType()),
    ]
)


def log_line_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Stream of log lines from Parquet files of ``(host, log_file, line_no, line)`` rows."""
    reader = spark.readStream.schema(LOG_LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def log_text_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Stream of closed text log files of any size under ``landing/<host>/<file>``.

    Host and log file come from the path. The handler numbers each batch's lines by their position.
    """
    return text_lines.text_rows(spark, landing, stream=True, max_files=max_files)


class LiveLogState:
    """``foreachBatch`` handler that keeps records, matches and run state current."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        search_level: str | None = "error",
        search_term: str | None = "FAILED",
        block_size: int = ordered.DEFAULT_BLOCK,
    ):
        self.spark = spark
        self.state = VersionedState(spark, state_dir)
        self.search_level = search_level
        self.search_term = search_term
        self.block_size = block_size

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        st = self.state
        prev = st.latest_before(batch_id)
        records = logs.parse(batch if "line_no" in batch.columns else text_lines.log_lines(batch))
        host_carry = st.current("host_carry", prev, ["host"])
        grouped = logs.with_status(logs.attribute(records, self.block_size, host_carry))
        grouped = grouped.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            grouped.select(*logs.RECORD_COLUMNS).write.mode("overwrite").parquet(st.append_path("records", batch_id))
            logs.search(grouped, self.search_level, self.search_term).write.mode("overwrite").parquet(
                st.append_path("matches", batch_id)
            )
            self._update_carry(grouped, batch_id)
            self._update_rollup(grouped, st.current("rollup", prev, RUN), batch_id)
            self._update_segments(grouped, st.current("segments", prev, SEGMENT), batch_id)
            self._update_levels(grouped, st.read("levels", prev), batch_id)
        finally:
            grouped.unpersist()
        st.commit(batch_id)

    def _update_carry(self, grouped: DataFrame, batch_id: int) -> None:
        last = (
            grouped.filter(F.col("run_id").isNotNull())
            .groupBy("host")
            .agg(F.max_by("run_id", F.struct("log_file", "line_no")).alias("_carry"))
        )
        self.state.change("host_carry", batch_id, last, ["host"])

    def _update_rollup(self, grouped: DataFrame, old: DataFrame | None, batch_id: int) -> None:
        parts = logs.rollup_parts(grouped)
        if old is not None:
            parts = logs.merge_rollup_parts(matching(old, grouped, RUN).unionByName(parts))
        self.state.change("rollup", batch_id, parts, RUN)

    def _update_segments(self, grouped: DataFrame, old: DataFrame | None, batch_id: int) -> None:
        carry = None
        if old is not None:
            # Only a run's last segment can go on.
            last = matching(old, grouped, RUN).groupBy(*RUN).agg(F.max(F.struct("segment_no", "layer", "line_count")).alias("_m")).select(*RUN, "_m.*")
            carry = last.select(*RUN, F.col("layer").alias("_prev_value"), F.col("segment_no").alias("_prev_seg"))
        segmented = logs.layer_segments(grouped, self.block_size, carry)
        counts = segmented.groupBy(*SEGMENT).agg(F.first("layer").alias("layer"), F.count(F.lit(1)).alias("line_count"))
        if old is not None:
            counts = last.unionByName(counts).groupBy(*SEGMENT).agg(F.first("layer").alias("layer"), F.sum("line_count").alias("line_count"))
        self.state.change("segments", batch_id, counts, SEGMENT)

    def _update_levels(self, grouped: DataFrame, old: DataFrame | None, batch_id: int) -> None:
        counts = logs.level_stats_parts(grouped)
        if old is not None:
            counts = old.unionByName(counts).agg(*[F.sum(c).alias(c) for c in ("total", "debug", "info", "warning", "error")])
        self.state.write("levels", batch_id, counts)

    # ---- reading the live state ------------------------------------------------------

    def records(self) -> DataFrame:
        return self.state.read_appended("records", RECORD_SCHEMA)

    def matches(self) -> DataFrame:
        return self.state.read_appended("matches", MATCH_SCHEMA)

    def runs(self) -> DataFrame:
        return logs.rollup_final(self.state.current("rollup", self.state.latest(), RUN))

    def segments(self) -> DataFrame:
        counts = self.state.current("segments", self.state.latest(), SEGMENT)
        return counts.select(
            "host", F.col("run_group").alias("run_id"), "segment_no", "layer", F.col("line_count").cast("bigint")
        )

    def level_stats(self) -> DataFrame:
        latest = self.state.latest()
        runs = self.state.current("rollup", latest, RUN).count()
        return self.state.read("levels", latest).select(
            *[F.col(c).cast("bigint").alias(c) for c in ("total", "debug", "info", "warning", "error")],
            F.lit(runs).cast("bigint").alias("runs"),
        )


def start_log_stream(
    lines: DataFrame, handler: LiveLogState, checkpoint: str, available_now: bool = True, processing_time: str | None = None
):
    """Start the live log query; ``available_now`` processes what has arrived, then stops."""
    writer = lines.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "5 seconds")
    return writer.start()


class LiveLedger:
    """``foreachBatch`` handler keeping, per host and short run id, the winning ledger entry."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state = VersionedState(spark, state_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        prev = self.state.latest_before(batch_id)
        entries = ledger.parse_entries(batch).filter(F.col("run_id").isNotNull()).withColumn("_short", ledger.short_id())
        old = self.state.current("best", prev, ["host", "_short"])
        if old is not None:
            entries = matching(old, entries, ["host", "_short"]).unionByName(entries)
        best = ledger._winner(entries, ["host", "_short"], ["written_at", "_pos"])
        self.state.change("best", batch_id, best, ["host", "_short"])
        self.state.commit(batch_id)

    def best(self) -> DataFrame | None:
        return self.state.current("best", self.state.latest(), ["host", "_short"])


def live_lookup(runs: DataFrame, best: DataFrame | None) -> DataFrame:
    """Each live run with its matching ledger entry's fields (NULL when none)."""
    if best is None:
        return runs.select(
            "host",
            "run_id",
            "status",
            *[F.lit(None).cast(t).alias(c) for c, t in (
                ("summary_run_id", "string"), ("summary_status", "string"), ("source_file", "string"), ("elapsed_seconds", "double"))],
        )
    matched = best.select(
        "host",
        F.col("_short").alias("run_id"),
        F.col("run_id").alias("summary_run_id"),
        F.col("status").alias("summary_status"),
        "source_file",
        "elapsed_seconds",
    )
    return runs.select("host", "run_id", "status").join(matched, ["host", "run_id"], "left")
