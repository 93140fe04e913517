"""Bronze, Silver and Gold layers of the survey job as lazy DataFrame plans.

Nothing here runs an action: each function returns plans that the job (``plans.job``)
writes. Silver shuffles to keep the latest rows; each Gold report is one aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators import features, ingest, quality, stats
from tierline.presets.survey import SURVEY, SurveySpec

BRONZE_LINEAGE = ("_ingested_at", "_source_file", "_batch_id")
DERIVED = ("bmi_category", "age_group", "sleep_efficiency", "caffeine_category")


def conform(raw: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    """The source's columns in schema order and type; a missing column raises ``ValueError``."""
    if missing := [f.name for f in spec.schema.fields if f.name not in raw.columns]:
        raise ValueError(f"the source lacks the columns {missing}")
    return raw.select(
        *[
            F.col(f.name).cast(f.dataType).alias(f.name)
            for f in spec.schema.fields
        ]
    )


def bronze(
    raw: DataFrame,
    spec: SurveySpec = SURVEY,
    batch_id: str | None = None,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Bronze: every delivered row, NaN as NULL, with lineage; ``_source_file`` is the file."""
    return ingest.bronze(conform(raw, spec), batch_id=batch_id, ingested_at=ingested_at, source_column=spec.source_column)


def flag(bronze_df: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    """Every Bronze row with its quarantine flag and ordered reasons."""
    return quality.validate(bronze_df, spec.rules)


def survivors(bronze_df: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    """Silver before the split: keep the latest row per key, then validate and enrich.

    The latest row is picked whether it is valid or not, so a newer invalid row displaces an
    older valid one, and only the rows that stay need validation.
    """
    return checked(quality.keep_latest(bronze_df, [spec.key], spec.latest_order), spec)


def checked(latest: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    """The latest rows with their flag, reasons and derived columns."""
    return features.enrich(flag(latest, spec), spec.bins).select(*latest.columns, quality.FLAG, quality.REASON, *DERIVED)


def silver_split(survivor_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid Silver without flag columns, quarantine with them)."""
    valid = survivor_df.filter(~F.col(quality.FLAG)).drop(quality.FLAG, quality.REASON)
    quarantine = survivor_df.filter(F.col(quality.FLAG))
    return valid, quarantine


def silver(bronze_df: DataFrame, spec: SurveySpec = SURVEY) -> tuple[DataFrame, DataFrame]:
    return silver_split(survivors(bronze_df, spec))


def correlation_pairs(valid: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    return stats.pairwise_correlation(valid, spec.correlation_columns)


def gold_correlation_matrix(valid: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    return stats.strongest(correlation_pairs(valid, spec), spec.correlation_min_abs)


def gold_lifestyle_impact(valid: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    label_orders = {name: bins for name, (_, bins) in spec.bins.items()}
    return stats.factor_impact(
        valid,
        spec.lifestyle_factors,
        spec.lifestyle_outcomes,
        spec.key,
        mean_scale=spec.mean_scale,
        label_orders=label_orders,
    )


def gold_risk_profiles(valid: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    return stats.group_profiles(valid, spec.risk_column, spec.risk_levels, spec.risk_features, mean_scale=spec.mean_scale)


def gold(valid: DataFrame, spec: SurveySpec = SURVEY) -> dict[str, DataFrame]:
    """The three named Gold reports, in report order."""
    return {
        "gold_correlation_matrix": gold_correlation_matrix(valid, spec),
        "gold_lifestyle_impact": gold_lifestyle_impact(valid, spec),
        "gold_risk_profiles": gold_risk_profiles(valid, spec),
    }
