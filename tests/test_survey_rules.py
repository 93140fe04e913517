"""Edge cases of validation, deduplication, binning and the Gold reports on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierline.operators import quality, stats
from tierline.plans import layers
from tierline.presets.survey import RAW_SCHEMA, SURVEY

# One invented respondent who passes every rule; tests change what they are about.
DEFAULTS = {
    "person_id": 9001, "age": 47, "gender": "Female", "occupation": "Nurse", "bmi": 26.4, "country": "PT",
    "sleep_duration_hrs": 6.2, "sleep_quality_score": 5.5, "rem_percentage": 19.5, "deep_sleep_percentage": 16.25,
    "sleep_latency_mins": 22, "wake_episodes_per_night": 3, "caffeine_mg_before_bed": 80,
    "alcohol_units_before_bed": 1.5, "screen_time_before_bed_mins": 95, "exercise_day": 0, "steps_that_day": 4312,
    "nap_duration_mins": 20, "stress_score": 6.5, "work_hours_that_day": 10.5, "chronotype": "Evening",
    "mental_health_condition": "Anxiety", "heart_rate_resting_bpm": 64, "sleep_aid_used": 1, "shift_work": 1,
    "room_temperature_celsius": 18.5, "weekend_sleep_diff_hrs": 2.25, "season": "Autumn", "day_type": "Weekend",
    "cognitive_performance_score": 58.0, "sleep_disorder_risk": "Mild", "felt_rested": 0,
    "file_name": "ward-7.csv", "line_no": 1, "received_at": dt.datetime(2026, 3, 9, 6, 30, 0),
}


def rows(spark, *overrides):
    data = []
    for k, o in enumerate(overrides):
        r = dict(DEFAULTS, line_no=k + 1)
        r.update(o)
        data.append(tuple(r[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(data, RAW_SCHEMA)


def flagged(spark, *overrides):
    return layers.flag(layers.bronze(rows(spark, *overrides)), SURVEY)


def reasons(df):
    return [r[quality.REASON] for r in df.orderBy("line_no").collect()]


def test_clean_row_passes_with_empty_reason(spark):
    out = flagged(spark, {}).collect()[0]
    assert out[quality.REASON] == "" and out[quality.FLAG] is False


@pytest.mark.parametrize(
    "override,reason",
    [
        ({"age": 200}, "age out of range"),
        ({"gender": "InvalidGender"}, "gender invalid value"),
        ({"age": 200, "gender": "Bad"}, "age out of range; gender invalid value"),
        ({"bmi": None}, "bmi out of range"),
        ({"bmi": float("nan")}, "bmi out of range"),
        ({"season": None}, "season invalid value"),
        ({"gender": "male"}, "gender invalid value"),
        ({"gender": " Male"}, "gender invalid value"),
        ({"person_id": None}, "person_id is null"),
        ({"age": 120}, ""),
        ({"age": 5}, ""),
    ],
)
def test_rule_reasons(spark, override, reason):
    assert reasons(flagged(spark, override)) == [reason]


def test_validation_keeps_every_row(spark):
    assert flagged(spark, {}, {"age": 200}, {"age": 200}).count() == 3


def test_later_row_wins_and_invalid_displaces_valid(spark):
    df = flagged(
        spark,
        {"person_id": 1, "age": 25, "received_at": dt.datetime(2026, 1, 1)},
        {"person_id": 1, "age": 200, "received_at": dt.datetime(2026, 2, 1)},
        {"person_id": 2, "age": 40},
    )
    kept = {r["person_id"]: r for r in quality.keep_latest(df, ["person_id"], SURVEY.latest_order).collect()}
    assert kept[1]["age"] == 200 and kept[1][quality.FLAG] is True
    assert kept[2]["age"] == 40


def test_null_ids_collapse_to_one(spark):
    df = flagged(spark, {"person_id": None}, {"person_id": None, "line_no": 9})
    out = quality.keep_latest(df, ["person_id"], SURVEY.latest_order).collect()
    assert len(out) == 1 and out[0][quality.REASON] == "person_id is null"


def test_same_arrival_later_line_wins(spark):
    df = flagged(spark, {"person_id": 1, "age": 25}, {"person_id": 1, "age": 30})
    out = quality.keep_latest(df, ["person_id"], SURVEY.latest_order).collect()
    assert [r["age"] for r in out] == [30]


def test_stored_rows_are_picked_by_place_without_sorting_whole_rows(spark, scratch):
    df = rows(spark, {"person_id": 1, "age": 25}, {"person_id": 1, "age": 30}, {"person_id": None}, {"person_id": None, "line_no": 9}, {"person_id": 2})
    df.unionByName(df).repartition(3).write.parquet(f"{scratch}/twice")
    table = spark.read.parquet(f"{scratch}/twice")
    picked = quality.keep_latest_stored(table, ["person_id"], SURVEY.latest_order)
    assert sorted(map(str, picked.collect())) == sorted(map(str, quality.keep_latest(df, ["person_id"], SURVEY.latest_order).collect()))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert [scan for scan in plan.split("ReadSchema: ")[1:] if "age" not in scan.splitlines()[0]]


def test_latest_rows_are_marked_where_they_lie_and_not_shuffled(spark, scratch):
    few = rows(spark, {"person_id": None}, {"person_id": None, "line_no": 9}, {"person_id": 2})
    many = rows(spark, {}).drop("person_id", "line_no").crossJoin(spark.range(9000).selectExpr("id % 5000 as person_id", "id as line_no"))
    df = few.unionByName(many)
    df.repartition(3).write.parquet(f"{scratch}/table")
    table = spark.read.parquet(f"{scratch}/table")
    marks = quality.latest_marks(table, ["person_id"], SURVEY.latest_order)
    picked = quality.marked_rows(table, marks)
    assert sorted(map(str, picked.collect())) == sorted(map(str, quality.keep_latest(df, ["person_id"], SURVEY.latest_order).select(df.columns).collect()))
    marks.write.parquet(f"{scratch}/marks")
    plan = quality.marked_rows(table, spark.read.parquet(f"{scratch}/marks"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    "bmi,label", [(18.5, "Normal"), (25.0, "Overweight"), (30.0, "Obese"), (31.0, "Obese"), (100.0, None), (17.0, "Underweight")]
)
def test_bmi_bins(spark, bmi, label):
    valid, quar = layers.silver(layers.bronze(rows(spark, {"bmi": bmi})))
    out = valid.unionByName(quar.drop(quality.FLAG, quality.REASON)).collect()[0]
    assert out["bmi_category"] == label


@pytest.mark.parametrize(
    "mg,label", [(-1, None), (0, "None"), (50, "Low"), (100, "Low"), (101, "Moderate"), (200, "Moderate"), (500, "High"), (501, None)]
)
def test_caffeine_bins(spark, mg, label):
    valid, _ = layers.silver(layers.bronze(rows(spark, {"caffeine_mg_before_bed": mg})))
    assert valid.collect()[0]["caffeine_category"] == label


@pytest.mark.parametrize("age,group", [(25, "25-34"), (35, "35-44"), (5, "18-24"), (55, "55+"), (120, None)])
def test_age_groups(spark, age, group):
    valid, _ = layers.silver(layers.bronze(rows(spark, {"age": age})))
    assert valid.collect()[0]["age_group"] == group


def test_split_counts_and_columns(spark):
    valid, quar = layers.silver(layers.bronze(rows(spark, {"person_id": 1}, {"person_id": 2, "age": 200})))
    assert valid.count() == 1 and quar.count() == 1
    assert quality.FLAG not in valid.columns and quality.REASON in quar.columns
    assert quar.collect()[0][quality.REASON] == "age out of range"


PEOPLE = [
    {"person_id": 11, "age": 31, "bmi": 20.0, "sleep_quality_score": 6.0, "stress_score": 2.0, "sleep_disorder_risk": "Healthy"},
    {"person_id": 12, "age": 41, "bmi": 22.0, "sleep_quality_score": 8.0, "stress_score": 2.0, "sleep_disorder_risk": "Healthy"},
    {"person_id": 13, "age": 51, "bmi": 24.0, "sleep_quality_score": 5.0, "stress_score": 6.0, "sleep_disorder_risk": "Mild"},
    {"person_id": 14, "age": 61, "bmi": 26.0, "sleep_quality_score": 10.0, "stress_score": 6.0, "sleep_disorder_risk": "Mild"},
]


def test_reports_of_four_people(spark):
    valid, _ = layers.silver(layers.bronze(rows(spark, *PEOPLE)))
    gold = layers.gold(valid)
    strongest = [(r["variable_1"], r["variable_2"], r["correlation"]) for r in gold["gold_correlation_matrix"].collect()]
    assert strongest[0] == ("age", "bmi", 1.0)
    assert [abs(c) for *_, c in strongest] == sorted((abs(c) for *_, c in strongest), reverse=True)
    life = {(r["lifestyle_factor"], r["factor_level"]): r for r in gold["gold_lifestyle_impact"].collect()}
    calm, tense = life["stress_score", "2.0"], life["stress_score", "6.0"]
    assert (calm["avg_sleep_quality"], calm["sample_count"]) == (7.0, 2)
    assert (tense["avg_sleep_quality"], tense["sample_count"]) == (7.5, 2)
    risk = {(r["risk_level"], r["feature"]): r for r in gold["gold_risk_profiles"].collect()}
    healthy = risk["Healthy", "age"]
    assert len(risk) == 60 and (healthy["mean_value"], healthy["std_value"], healthy["sample_count"]) == (36.0, 7.07, 2)


def test_absent_level_has_zero_count(spark):
    valid, _ = layers.silver(layers.bronze(rows(spark, *PEOPLE[:3])))
    severe = [r for r in layers.gold_risk_profiles(valid).collect() if r["risk_level"] == "Severe"]
    assert len(severe) == 15 and all(r["sample_count"] == 0 and r["mean_value"] is None for r in severe)


def test_missing_factor_is_skipped_and_all_missing_fails(spark):
    valid, _ = layers.silver(layers.bronze(rows(spark, *PEOPLE)))
    out = stats.factor_impact(valid.drop("stress_score"), SURVEY.lifestyle_factors, SURVEY.lifestyle_outcomes, "person_id")
    assert "stress_score" not in {r["lifestyle_factor"] for r in out.collect()}
    with pytest.raises(ValueError):
        stats.factor_impact(valid.select("person_id"), SURVEY.lifestyle_factors, SURVEY.lifestyle_outcomes, "person_id")


def test_null_in_one_column_only_leaves_its_pairs(spark):
    data = [{"person_id": i, "age": 20 + i, "bmi": 20.0 + 2 * i, "stress_score": float(i % 3)} for i in range(1, 8)]
    data[0]["bmi"] = None
    valid, _ = layers.silver(layers.bronze(rows(spark, *data)))
    pairs = {(p["variable_1"], p["variable_2"]): p["correlation"] for p in layers.correlation_pairs(valid).collect()}
    assert pairs[("age", "bmi")] == pytest.approx(1.0)
    assert pairs[("age", "stress_score")] is not None


def test_results_do_not_depend_on_partitioning(spark):
    df = layers.bronze(rows(spark, *PEOPLE))
    a = sorted(map(str, layers.gold_lifestyle_impact(layers.silver(df)[0]).collect()))
    b = sorted(map(str, layers.gold_lifestyle_impact(layers.silver(df.repartition(5))[0]).collect()))
    assert a == b


def test_no_python_udfs_in_silver_plan(spark):
    valid, _ = layers.silver(layers.bronze(rows(spark, *PEOPLE)))
    plan = valid._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bronze_stamps_one_batch_and_keeps_rows(spark):
    df = layers.bronze(rows(spark, *PEOPLE))
    out = df.collect()
    assert len(out) == 4
    assert len({r["_batch_id"] for r in out}) == 1 and len({r["_ingested_at"] for r in out}) == 1
    assert {r["_source_file"] for r in out} == {"ward-7.csv"}
    assert df.select(F.col("gender")).collect()[1][0] == "Female"
