"""Replay of quarantined rows: repair what is certain, validate again, and move what passes to Silver.

Only category values that differ from an allowed one in letter case or outer spaces are repaired. The
outcome is stored first and the two tables are changed from it: rows that Silver already has are not
added again, so a replay that stopped half-way can simply be repeated.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.rules import Rule
from tierline.operators import quality
from tierline.plans.job import Store
from tierline.presets.survey import SURVEY, SurveySpec
from tierline.sources import storage, tables


def _plain(value: Column) -> Column:
    """Without spaces at both ends, A to Z in lower case; other letters keep their case."""
    return F.translate(F.trim(value), string.ascii_uppercase, string.ascii_lowercase)


def _allowed_form(value: Column, allowed: Sequence[str]) -> Column:
    """The allowed value that equals ``value`` but for case and outer spaces; else ``value`` itself."""
    alike = F.get(F.filter(F.array(*[F.lit(v) for v in allowed]), lambda v: _plain(v) == _plain(value)), F.lit(0))
    return F.when(value.isin(*allowed), value).otherwise(F.coalesce(alike, value))


def repaired(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Replace category values by the allowed value that they differ from in case or outer spaces only."""
    return rows.withColumns({rule.column: _allowed_form(F.col(rule.column), rule.values) for rule in quality.set_rules(rules)})


def replay_quarantine(spark: SparkSession, store: Store, spec: SurveySpec = SURVEY) -> DataFrame:
    """Replay the stored quarantine of ``store`` into its valid Silver table.

    Returns one row per row quarantined before: its key, file and line, ``old_reason``, ``new_reason``
    and ``recovered``. What still fails stays quarantined, with repaired values and new reasons.
    """
    before = tables.read_parquet(spark, store.quarantine)
    again = quality.validate(repaired(before.withColumnRenamed(quality.REASON, "old_reason").drop(quality.FLAG), spec.rules), spec.rules)
    path = storage.new_run_dir(spark, "replay")
    tables.write_parquet(again, path)
    outcome = tables.read_parquet(spark, path)

    passed = outcome.filter(~F.col(quality.FLAG))
    present = tables.read_parquet(spark, store.silver)
    new = passed.join(present.select(spec.key), spec.key, "left_anti")
    new.select(present.columns).write.mode("append").parquet(store.silver)
    tables.write_parquet(outcome.filter(F.col(quality.FLAG)).select(before.columns), store.quarantine)
    return outcome.select(
        spec.key,
        "file_name",
        "line_no",
        "old_reason",
        F.col(quality.REASON).alias("new_reason"),
        (~F.col(quality.FLAG)).alias("recovered"),
    )
