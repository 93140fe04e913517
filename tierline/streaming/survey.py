"""Continuous Bronze ingestion of survey export files as they arrive.

Files are picked up by Structured Streaming's file source, which records in its
checkpoint which files are done. Each micro-batch is stamped with one batch id and one
ingestion time and written under its own batch folder, replacing that folder if the
batch is run again after a failure; so every file lands in Bronze exactly once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tierline.plans import layers
from tierline.plans.merge import SilverMerge
from tierline.presets.survey import SURVEY, SurveySpec
from tierline.sources import csv_text, tables, text_lines
from tierline.streaming.state import VersionedState


def survey_file_stream(spark: SparkSession, landing: str, spec: SurveySpec = SURVEY, max_files: int | None = None) -> DataFrame:
    """Stream of survey rows from Parquet export files; a batch takes all that have arrived, or ``max_files``."""
    reader = spark.readStream.schema(spec.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def survey_text_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Stream of raw CSV export files; the handler reads each by its own header."""
    return text_lines.text_rows(spark, landing, stream=True, max_files=max_files)


def delivered_rows(batch: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    """A batch's survey rows, read from CSV text if it was delivered as such."""
    return csv_text.csv_rows(batch, spec.schema) if "split" in batch.columns else batch


class BronzeAppender:
    """``foreachBatch`` handler appending stamped rows to a Bronze table folder."""

    def __init__(self, spark: SparkSession, bronze_dir: str, spec: SurveySpec = SURVEY):
        self.spark = spark
        self.spec = spec
        self.state = VersionedState(spark, bronze_dir)
        self.run_tag = uuid.uuid4().hex[:8]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stamped = layers.bronze(
            delivered_rows(batch, self.spec),
            self.spec,
            batch_id=f"{self.run_tag}-{batch_id}",
            ingested_at=dt.datetime.now(dt.timezone.utc),
        )
        stamped.write.mode("overwrite").parquet(self.state.append_path("rows", batch_id))
        self.state.commit(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """The stored rows of one batch."""
        return tables.read_parquet(self.spark, self.state.append_path("rows", batch_id))

    def table(self) -> DataFrame:
        """Bronze as stored: the rows of every committed batch."""
        schema = layers.bronze(self.spark.createDataFrame([], self.spec.schema), self.spec).schema
        return self.state.read_appended("rows", schema)


class LiveSurvey:
    """``foreachBatch`` handler keeping Bronze, Silver, quarantine and the Gold reports current.

    A batch is appended to Bronze and merged from there, so a batch that is run again replaces its own
    Bronze rows, and its files are merged once.
    """

    def __init__(self, spark: SparkSession, root: str, spec: SurveySpec = SURVEY):
        self.bronze = BronzeAppender(spark, f"{root}/bronze", spec)
        self.silver = SilverMerge(spark, f"{root}/silver", spec, reports=True)
        self.gold_dir = f"{root}/gold"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.bronze(batch, batch_id)
        self.silver.merge(self.bronze.batch(batch_id))
        for name, report in self.silver.gold().items():
            tables.write_csv(report, f"{self.gold_dir}/{name}")


def start_ingest(rows: DataFrame, appender: BronzeAppender | LiveSurvey, checkpoint: str, available_now: bool = True):
    writer = rows.writeStream.foreachBatch(appender).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
