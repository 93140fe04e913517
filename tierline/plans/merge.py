"""Incremental Silver: merge newly arrived Bronze rows into stored Silver and quarantine.

Delivered rows are validated, enriched and written once, and stay where they lie. The valid and the
quarantine table list where the latest row of each respondent is, in parts by hash of the respondent.
A merge reads and replaces only the parts of the respondents in the new rows: their stored rows compete
with the new ones by key and order alone, and the latest enters the table it now belongs to. So a merge
writes the delivery and these short lists, however wide the rows are that it leaves alone. Lists are
written as new versions (a part is never overwritten while it is read), and a list of merged files makes
a repeated merge write nothing, so after every file is merged, in any grouping or order, both tables
equal a full build.

The Gold reports can be kept with them as sums: rows that enter valid Silver add their share, rows
that leave it take theirs back, and no merge reads the rest of Silver for its reports.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tierline.operators import quality, running
from tierline.plans import job, layers
from tierline.presets.survey import SURVEY, SurveySpec
from tierline.streaming.state import HashedTable, VersionedState, matching

# Where a row lies: its Parquet file, its number in that file, and the merge that wrote it.
PLACE = (StructField("_file", StringType()), StructField("_row", LongType()), StructField("_home", LongType()))


class SilverMerge:
    """Versioned valid Silver, quarantine and merged-file tables under ``root``; report sums if asked.

    ``parts`` should grow with the table, so that a part stays at some gigabytes, and must stay the
    same for as long as a ``root`` is used.
    """

    def __init__(self, spark: SparkSession, root: str, spec: SurveySpec = SURVEY, reports: bool = False, parts: int = 64):
        self.reports = reports
        self.spark = spark
        self.spec = spec
        self.state = VersionedState(spark, root)
        bronze = layers.bronze(spark.createDataFrame([], spec.schema), spec)
        self.columns = bronze.columns
        self.files_schema = StructType([bronze.schema[spec.source_column]])
        self.rows_schema = layers.checked(bronze, spec).schema
        self.listed = list(dict.fromkeys([spec.key, *spec.latest_order, quality.FLAG]))
        places = StructType([*[self.rows_schema[name] for name in self.listed], *PLACE])
        self.valid_table = HashedTable(self.state, "valid", spec.key, places, parts)
        self.quarantine_table = HashedTable(self.state, "quarantine", spec.key, places, parts)

    def merge(self, new_bronze: DataFrame) -> int:
        """Merge Bronze rows of files not merged before; returns the version that holds them."""
        spec, prev = self.spec, self.state.latest()
        files = self.state.read_appended("files", self.files_schema).withColumnRenamed(spec.source_column, "_merged")
        fresh = new_bronze.select(*self.columns).join(F.broadcast(files), F.col(spec.source_column).eqNullSafe(F.col("_merged")), "left_anti")
        if prev is not None and fresh.isEmpty():
            return prev

        version = 0 if prev is None else prev + 1
        self.state.write("rows", version, layers.checked(fresh, spec))
        written = self._rows([version])
        new = quality.placed(written, self.listed).withColumn("_home", F.lit(version).cast("long"))
        touched = {row["part"] for row in new.select(self.valid_table.part().alias("part")).distinct().collect()}
        valid_now = self.valid_table.read(prev, touched)
        stored = valid_now.unionByName(self.quarantine_table.read(prev, touched))
        latest = quality.keep_latest(stored.unionByName(new), [spec.key], spec.latest_order).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.valid_table.replace(version, prev, latest.filter(~F.col(quality.FLAG)), touched)
            self.quarantine_table.replace(version, prev, latest.filter(quality.FLAG), touched)
        finally:
            latest.unpersist()
        written.select(spec.source_column).distinct().write.mode("overwrite").parquet(self.state.append_path("files", version))
        if self.reports:
            entered, left = (self._listed_rows(matching(t, new, [spec.key])) for t in (self.valid_table.read(version, touched), valid_now))
            sums, earlier = self._report_sums(running.changes(entered, left)), self.state.read("sums", prev)
            self.state.write("sums", version, running.merged(sums if earlier is None else earlier.unionByName(sums)))
        self.state.commit(version)
        return version

    def _rows(self, versions: Iterable[int]) -> DataFrame:
        """All rows that the given merges wrote, current or not."""
        return self.spark.read.schema(self.rows_schema).parquet(*[self.state.path("rows", v) for v in versions])

    def _listed_rows(self, places: DataFrame) -> DataFrame:
        """The whole rows at the listed places; deliveries without any are not read."""
        homes = {row["_home"]: row["count"] for row in places.groupBy("_home").count().collect()}
        if not homes:
            return self.spark.createDataFrame([], self.rows_schema)
        if sum(homes.values()) <= job.MOST_MARKED_ROWS:
            return quality.marked_rows(self._rows(sorted(homes)), quality.marks(places))
        return quality.rows_at(self._rows(sorted(homes)), places)

    def _report_sums(self, changed: DataFrame) -> DataFrame:
        spec = self.spec
        changed = changed.withColumn("_keyed", F.when(F.col(spec.key).isNotNull(), 1.0))
        outcomes = [source for source, _ in spec.lifestyle_outcomes]
        return (
            running.pair_sums(changed, spec.correlation_columns)
            .unionByName(running.group_sums(changed, "factor", spec.lifestyle_factors, [*outcomes, "_keyed"]))
            .unionByName(running.group_sums(changed, "profile", [spec.risk_column], spec.risk_features))
        )

    def gold(self) -> dict[str, DataFrame]:
        """The three Gold reports over the merged valid rows, from their sums."""
        spec, sums = self.spec, self.state.read("sums", self.state.latest())
        label_orders = {name: bins for name, (_, bins) in spec.bins.items()}
        return {
            "gold_correlation_matrix": running.correlations(sums, spec.correlation_columns, spec.correlation_min_abs),
            "gold_lifestyle_impact": running.factor_impact(sums, spec.lifestyle_factors, spec.lifestyle_outcomes, label_orders),
            "gold_risk_profiles": running.group_profiles(sums, spec.risk_levels, spec.risk_features),
        }

    def valid(self) -> DataFrame:
        return self._listed_rows(self.valid_table.read(self.state.latest())).drop(quality.FLAG, quality.REASON)

    def quarantine(self) -> DataFrame:
        return self._listed_rows(self.quarantine_table.read(self.state.latest()))
