"""The sleep-health survey: its schema, validation rules, bins and report parameters.

The values here define the survey's data contract; the operators are generic and take
them as arguments, so another dataset only needs another preset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tierline.functions.bins import Bins
from tierline.functions.rules import InRange, NotNull, OneOf, Rule

# The 32 survey columns in export order, with their types.
SURVEY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("person_id", "bigint"),
    ("age", "bigint"),
    ("gender", "string"),
    ("occupation", "string"),
    ("bmi", "double"),
    ("country", "string"),
    ("sleep_duration_hrs", "double"),
    ("sleep_quality_score", "double"),
    ("rem_percentage", "double"),
    ("deep_sleep_percentage", "double"),
    ("sleep_latency_mins", "bigint"),
    ("wake_episodes_per_night", "bigint"),
    ("caffeine_mg_before_bed", "bigint"),
    ("alcohol_units_before_bed", "double"),
    ("screen_time_before_bed_mins", "bigint"),
    ("exercise_day", "bigint"),
    ("steps_that_day", "bigint"),
    ("nap_duration_mins", "bigint"),
    ("stress_score", "double"),
    ("work_hours_that_day", "double"),
    ("chronotype", "string"),
    ("mental_health_condition", "string"),
    ("heart_rate_resting_bpm", "bigint"),
    ("sleep_aid_used", "bigint"),
    ("shift_work", "bigint"),
    ("room_temperature_celsius", "double"),
    ("weekend_sleep_diff_hrs", "double"),
    ("season", "string"),
    ("day_type", "string"),
    ("cognitive_performance_score", "double"),
    ("sleep_disorder_risk", "string"),
    ("felt_rested", "bigint"),
)

# Delivery columns that every survey row carries next to the 32 answers.
DELIVERY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("file_name", "string"),
    ("line_no", "bigint"),
    ("received_at", "timestamp"),
)

_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType(), "timestamp": TimestampType()}


def struct_of(columns: tuple[tuple[str, str], ...]) -> StructType:
    return StructType([StructField(n, _TYPES[t], True) for n, t in columns])


SURVEY_SCHEMA = struct_of(SURVEY_COLUMNS)
RAW_SCHEMA = struct_of(SURVEY_COLUMNS + DELIVERY_COLUMNS)

# Validation rules, in the order their reasons are reported.
RULES: tuple[Rule, ...] = (
    InRange("age", 0, 120),
    InRange("bmi", 10.0, 60.0),
    InRange("sleep_duration_hrs", 0.0, 24.0),
    InRange("sleep_quality_score", 1.0, 10.0),
    InRange("heart_rate_resting_bpm", 30, 200),
    InRange("stress_score", 0.0, 10.0),
    OneOf("gender", ("Male", "Female", "Other")),
    OneOf("chronotype", ("Morning", "Evening", "Neutral")),
    OneOf("mental_health_condition", ("Healthy", "Anxiety", "Depression", "Both")),
    OneOf("sleep_disorder_risk", ("Healthy", "Mild", "Moderate", "Severe")),
    OneOf("season", ("Spring", "Summer", "Autumn", "Winter")),
    OneOf("day_type", ("Weekday", "Weekend")),
    NotNull("person_id"),
)

# Category bins: BMI and age are left-closed, caffeine is right-closed.
BMI_BINS = Bins((0.0, 18.5, 25.0, 30.0, 100.0), ("Underweight", "Normal", "Overweight", "Obese"), "left")
AGE_BINS = Bins((0, 25, 35, 45, 55, 120), ("18-24", "25-34", "35-44", "45-54", "55+"), "left")
CAFFEINE_BINS = Bins((-1, 0, 100, 200, 500), ("None", "Low", "Moderate", "High"), "right")

# Gold report parameters.
CORRELATION_MIN_ABS = 0.05
CORRELATION_COLUMNS: tuple[str, ...] = (
    "age", "bmi", "sleep_duration_hrs", "sleep_quality_score",
    "rem_percentage", "deep_sleep_percentage", "sleep_latency_mins",
    "wake_episodes_per_night", "caffeine_mg_before_bed",
    "alcohol_units_before_bed", "screen_time_before_bed_mins",
    "exercise_day", "steps_that_day", "nap_duration_mins",
    "stress_score", "work_hours_that_day", "heart_rate_resting_bpm",
    "room_temperature_celsius", "weekend_sleep_diff_hrs",
    "cognitive_performance_score",
)
LIFESTYLE_FACTORS: tuple[str, ...] = (
    "caffeine_category", "alcohol_units_before_bed",
    "screen_time_before_bed_mins", "exercise_day",
    "nap_duration_mins", "stress_score",
)
# Outcome columns averaged per lifestyle level, with their report names.
LIFESTYLE_OUTCOMES: tuple[tuple[str, str], ...] = (
    ("sleep_quality_score", "avg_sleep_quality"),
    ("sleep_duration_hrs", "avg_sleep_duration"),
    ("cognitive_performance_score", "avg_cognitive_score"),
)
RISK_LEVEL_COLUMN = "sleep_disorder_risk"
RISK_LEVELS: tuple[str, ...] = ("Healthy", "Mild", "Moderate", "Severe")
RISK_FEATURES: tuple[str, ...] = (
    "age", "bmi", "sleep_duration_hrs", "sleep_quality_score",
    "rem_percentage", "deep_sleep_percentage", "sleep_latency_mins",
    "wake_episodes_per_night", "caffeine_mg_before_bed",
    "alcohol_units_before_bed", "screen_time_before_bed_mins",
    "stress_score", "work_hours_that_day", "heart_rate_resting_bpm",
    "cognitive_performance_score",
)

GOLD_REPORTS: tuple[str, ...] = ("gold_correlation_matrix", "gold_lifestyle_impact", "gold_risk_profiles")

KEY = "person_id"
# "Latest" means greatest arrival time, then file name, then line within the file.
LATEST_ORDER: tuple[str, ...] = ("received_at", "file_name", "line_no")
FILE_ORDER: tuple[str, ...] = ("received_at", "file_name", "line_no")


@dataclass(frozen=True)
class SurveySpec:
    """Everything the layer jobs need to know about the dataset."""

    schema: StructType = RAW_SCHEMA
    rules: tuple[Rule, ...] = RULES
    key: str = KEY
    latest_order: tuple[str, ...] = LATEST_ORDER
    source_column: str = "file_name"
    correlation_columns: tuple[str, ...] = CORRELATION_COLUMNS
    correlation_min_abs: float = CORRELATION_MIN_ABS
    lifestyle_factors: tuple[str, ...] = LIFESTYLE_FACTORS
    lifestyle_outcomes: tuple[tuple[str, str], ...] = LIFESTYLE_OUTCOMES
    risk_column: str = RISK_LEVEL_COLUMN
    risk_levels: tuple[str, ...] = RISK_LEVELS
    risk_features: tuple[str, ...] = RISK_FEATURES
    # Scale of the exact decimal sums behind report means; None uses floating avg.
    mean_scale: int | None = 6
    bins: dict = field(default_factory=lambda: {
        "bmi_category": ("bmi", BMI_BINS),
        "age_group": ("age", AGE_BINS),
        "caffeine_category": ("caffeine_mg_before_bed", CAFFEINE_BINS),
    })


SURVEY = SurveySpec()
