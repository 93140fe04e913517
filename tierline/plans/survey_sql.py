"""Reference SQL for the survey queries, for DuckDB over tables registered as views.

Each constant states in plain SQL what the query of the same name returns, and the
tests compare the Spark plans with it. Shared steps are common table expressions.
"""

from __future__ import annotations

from tierline.presets.survey import (
    CORRELATION_COLUMNS,
    LIFESTYLE_FACTORS,
    RISK_FEATURES,
    RISK_LEVELS,
    SURVEY_COLUMNS,
)

_DOUBLES = [n for n, t in SURVEY_COLUMNS if t == "double"]


def _nan_free(name: str) -> str:
    if name in _DOUBLES:
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
    return name


_ALL = [n for n, _ in SURVEY_COLUMNS] + ["file_name", "line_no", "received_at"]

# Survey rows with NaN as NULL.
BRONZE_CTE = "bronze AS (SELECT " + ", ".join(_nan_free(c) for c in _ALL) + " FROM survey_responses)"

_REASON = """concat_ws('; ',
    CASE WHEN NOT coalesce(age BETWEEN 0 AND 120, false) THEN 'age out of range' END,
    CASE WHEN NOT coalesce(bmi BETWEEN 10 AND 60, false) THEN 'bmi out of range' END,
    CASE WHEN NOT coalesce(sleep_duration_hrs BETWEEN 0 AND 24, false) THEN 'sleep_duration_hrs out of range' END,
    CASE WHEN NOT coalesce(sleep_quality_score BETWEEN 1 AND 10, false) THEN 'sleep_quality_score out of range' END,
    CASE WHEN NOT coalesce(heart_rate_resting_bpm BETWEEN 30 AND 200, false) THEN 'heart_rate_resting_bpm out of range' END,
    CASE WHEN NOT coalesce(stress_score BETWEEN 0 AND 10, false) THEN 'stress_score out of range' END,
    CASE WHEN NOT coalesce(gender IN ('Male', 'Female', 'Other'), false) THEN 'gender invalid value' END,
    CASE WHEN NOT coalesce(chronotype IN ('Morning', 'Evening', 'Neutral'), false) THEN 'chronotype invalid value' END,
    CASE WHEN NOT coalesce(mental_health_condition IN ('Healthy', 'Anxiety', 'Depression', 'Both'), false)
         THEN 'mental_health_condition invalid value' END,
    CASE WHEN NOT coalesce(sleep_disorder_risk IN ('Healthy', 'Mild', 'Moderate', 'Severe'), false)
         THEN 'sleep_disorder_risk invalid value' END,
    CASE WHEN NOT coalesce(season IN ('Spring', 'Summer', 'Autumn', 'Winter'), false) THEN 'season invalid value' END,
    CASE WHEN NOT coalesce(day_type IN ('Weekday', 'Weekend'), false) THEN 'day_type invalid value' END,
    CASE WHEN person_id IS NULL THEN 'person_id is null' END)"""

# Bronze rows with their reasons and flag.
FLAGGED_CTE = f"""flagged AS (
  SELECT *, {_REASON} <> '' AS _is_quarantined, {_REASON} AS _quarantine_reason FROM bronze)"""

_BMI = """CASE WHEN bmi >= 0 AND bmi < 18.5 THEN 'Underweight' WHEN bmi >= 18.5 AND bmi < 25 THEN 'Normal'
  WHEN bmi >= 25 AND bmi < 30 THEN 'Overweight' WHEN bmi >= 30 AND bmi < 100 THEN 'Obese' END"""
_AGE = """CASE WHEN age >= 0 AND age < 25 THEN '18-24' WHEN age >= 25 AND age < 35 THEN '25-34'
  WHEN age >= 35 AND age < 45 THEN '35-44' WHEN age >= 45 AND age < 55 THEN '45-54' WHEN age >= 55 AND age < 120 THEN '55+' END"""
_CAFFEINE = """CASE WHEN caffeine_mg_before_bed > -1 AND caffeine_mg_before_bed <= 0 THEN 'None'
  WHEN caffeine_mg_before_bed > 0 AND caffeine_mg_before_bed <= 100 THEN 'Low'
  WHEN caffeine_mg_before_bed > 100 AND caffeine_mg_before_bed <= 200 THEN 'Moderate'
  WHEN caffeine_mg_before_bed > 200 AND caffeine_mg_before_bed <= 500 THEN 'High' END"""

# Latest row per person (NULL ids form one group), enriched; then the valid ones.
SILVER_CTES = f"""{BRONZE_CTE},
{FLAGGED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS _rn
  FROM flagged),
survivors AS (
  SELECT * EXCLUDE (_rn), {_BMI} AS bmi_category, {_AGE} AS age_group,
         rem_percentage + deep_sleep_percentage AS sleep_efficiency, {_CAFFEINE} AS caffeine_category
  FROM ranked WHERE _rn = 1),
valid AS (SELECT * FROM survivors WHERE NOT _is_quarantined)"""


def _round(expr: str, places: int) -> str:
    return f"(round_even(({expr}) * {10 ** places}.0, 0) / {10 ** places}.0 + 0.0)"


def _mean(col: str) -> str:
    return f"(sum(CAST({col} AS DECIMAL(28,6)))::DOUBLE / count({col}))"


VALIDATE_AND_FLAG_SQL = f"WITH {BRONZE_CTE}, {FLAGGED_CTE} SELECT * FROM flagged"

RANGE_RULE_CHECK_SQL = f"""WITH {BRONZE_CTE}
SELECT file_name, line_no, person_id, list_filter([
  CASE WHEN NOT coalesce(age BETWEEN 0 AND 120, false) THEN 'age' END,
  CASE WHEN NOT coalesce(bmi BETWEEN 10 AND 60, false) THEN 'bmi' END,
  CASE WHEN NOT coalesce(sleep_duration_hrs BETWEEN 0 AND 24, false) THEN 'sleep_duration_hrs' END,
  CASE WHEN NOT coalesce(sleep_quality_score BETWEEN 1 AND 10, false) THEN 'sleep_quality_score' END,
  CASE WHEN NOT coalesce(heart_rate_resting_bpm BETWEEN 30 AND 200, false) THEN 'heart_rate_resting_bpm' END,
  CASE WHEN NOT coalesce(stress_score BETWEEN 0 AND 10, false) THEN 'stress_score' END], lambda x: x IS NOT NULL) AS out_of_range
FROM bronze"""

ALLOWED_SET_RULE_CHECK_SQL = """SELECT file_name, line_no, person_id, list_filter([
  CASE WHEN NOT coalesce(gender IN ('Male', 'Female', 'Other'), false) THEN 'gender' END,
  CASE WHEN NOT coalesce(chronotype IN ('Morning', 'Evening', 'Neutral'), false) THEN 'chronotype' END,
  CASE WHEN NOT coalesce(mental_health_condition IN ('Healthy', 'Anxiety', 'Depression', 'Both'), false)
       THEN 'mental_health_condition' END,
  CASE WHEN NOT coalesce(sleep_disorder_risk IN ('Healthy', 'Mild', 'Moderate', 'Severe'), false) THEN 'sleep_disorder_risk' END,
  CASE WHEN NOT coalesce(season IN ('Spring', 'Summer', 'Autumn', 'Winter'), false) THEN 'season' END,
  CASE WHEN NOT coalesce(day_type IN ('Weekday', 'Weekend'), false) THEN 'day_type' END], lambda x: x IS NOT NULL) AS invalid_value
FROM survey_responses"""

NULL_KEY_CHECK_SQL = "SELECT file_name, line_no, received_at FROM survey_responses WHERE person_id IS NULL"

KEEP_LATEST_PER_PERSON_SQL = """SELECT person_id, file_name, line_no, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
  FROM survey_responses) WHERE rn = 1"""

# DuckDB orders NaN above every number, so a NaN BMI falls in no bin.
BMI_CATEGORY_SQL = f"SELECT file_name, line_no, bmi, {_BMI} AS bmi_category FROM survey_responses"

AGE_GROUP_SQL = f"SELECT file_name, line_no, age, {_AGE} AS age_group FROM survey_responses"

SLEEP_EFFICIENCY_SQL = """SELECT file_name, line_no,
  CASE WHEN isnan(rem_percentage + deep_sleep_percentage) THEN NULL ELSE rem_percentage + deep_sleep_percentage END
    AS sleep_efficiency
FROM survey_responses"""

CAFFEINE_CATEGORY_SQL = f"SELECT file_name, line_no, caffeine_mg_before_bed, {_CAFFEINE} AS caffeine_category FROM survey_responses"

REASON_FREQUENCIES_SQL = f"""WITH {BRONZE_CTE}, {FLAGGED_CTE}
SELECT _quarantine_reason AS reason, count(*) AS rows FROM flagged GROUP BY 1 ORDER BY rows DESC, reason"""

VALIDATION_TALLY_SQL = f"""WITH {SILVER_CTES}
SELECT (SELECT count(*) FROM flagged) AS total_rows,
       (SELECT count(*) FROM flagged WHERE _is_quarantined) AS flagged_rows,
       (SELECT count(*) FROM survivors WHERE NOT _is_quarantined) AS valid_rows,
       (SELECT count(*) FROM survivors WHERE _is_quarantined) AS quarantined_rows,
       (SELECT count(*) FROM survivors) AS distinct_keys"""

FLAGGED_SAMPLE_SQL = f"""WITH {BRONZE_CTE}, {FLAGGED_CTE}
SELECT file_name, line_no, person_id, age, bmi, _quarantine_reason FROM flagged WHERE _is_quarantined
ORDER BY received_at, file_name, line_no LIMIT 20"""

_RULE_ROWS = [
    ("age", "age out of range", "NOT coalesce(age BETWEEN 0 AND 120, false)"),
    ("bmi", "bmi out of range", "NOT coalesce(bmi BETWEEN 10 AND 60, false)"),
    ("sleep_duration_hrs", "sleep_duration_hrs out of range", "NOT coalesce(sleep_duration_hrs BETWEEN 0 AND 24, false)"),
    ("sleep_quality_score", "sleep_quality_score out of range", "NOT coalesce(sleep_quality_score BETWEEN 1 AND 10, false)"),
    ("heart_rate_resting_bpm", "heart_rate_resting_bpm out of range", "NOT coalesce(heart_rate_resting_bpm BETWEEN 30 AND 200, false)"),
    ("stress_score", "stress_score out of range", "NOT coalesce(stress_score BETWEEN 0 AND 10, false)"),
    ("gender", "gender invalid value", "NOT coalesce(gender IN ('Male', 'Female', 'Other'), false)"),
    ("chronotype", "chronotype invalid value", "NOT coalesce(chronotype IN ('Morning', 'Evening', 'Neutral'), false)"),
    ("mental_health_condition", "mental_health_condition invalid value",
     "NOT coalesce(mental_health_condition IN ('Healthy', 'Anxiety', 'Depression', 'Both'), false)"),
    ("sleep_disorder_risk", "sleep_disorder_risk invalid value",
     "NOT coalesce(sleep_disorder_risk IN ('Healthy', 'Mild', 'Moderate', 'Severe'), false)"),
    ("season", "season invalid value", "NOT coalesce(season IN ('Spring', 'Summer', 'Autumn', 'Winter'), false)"),
    ("day_type", "day_type invalid value", "NOT coalesce(day_type IN ('Weekday', 'Weekend'), false)"),
    ("person_id", "person_id is null", "person_id IS NULL"),
]

RULE_FAILURE_COUNTS_SQL = f"WITH {BRONZE_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT {k + 1}::BIGINT AS rule_no, '{c}' AS column_name, '{r}' AS reason, count(*) FILTER (WHERE {cond}) AS failures FROM bronze"
    for k, (c, r, cond) in enumerate(_RULE_ROWS)
)

QUARANTINE_RATE_BY_FILE_SQL = f"""WITH {BRONZE_CTE}, {FLAGGED_CTE}
SELECT file_name, max(received_at) AS received_at, count(*) AS rows, count(*) FILTER (WHERE _is_quarantined) AS flagged_rows,
       (count(*) FILTER (WHERE _is_quarantined))::DOUBLE / count(*) AS flagged_share
FROM flagged GROUP BY file_name"""

DEDUP_DISPLACED_VALID_SQL = f"""WITH {BRONZE_CTE}, {FLAGGED_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn,
                  count(*) FILTER (WHERE _quarantine_reason = '') OVER (PARTITION BY person_id) AS valid_rows_lost
           FROM flagged WHERE person_id IS NOT NULL)
SELECT person_id, file_name, line_no, _quarantine_reason, valid_rows_lost FROM ranked
WHERE rn = 1 AND _quarantine_reason <> '' AND valid_rows_lost > 0"""

_PAIRS = [(i, j) for i in range(len(CORRELATION_COLUMNS)) for j in range(i + 1, len(CORRELATION_COLUMNS))]

_PAIR_LIST = ",\n    ".join(
    f"{{'v1': '{CORRELATION_COLUMNS[i]}', 'v2': '{CORRELATION_COLUMNS[j]}', 'i': {i}, 'j': {j}, "
    f"'x': {CORRELATION_COLUMNS[i]}::DOUBLE, 'y': {CORRELATION_COLUMNS[j]}::DOUBLE}}"
    for i, j in _PAIRS
)

# Pearson r per pair over rows where both values are present, rounded half to even.
CORRELATION_CTE = f"""pairs AS (SELECT unnest([
    {_PAIR_LIST}], recursive := true) FROM valid),
moments AS (
  SELECT v1, v2, i, j, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy
  FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY v1, v2, i, j),
corr AS (
  SELECT v1 AS variable_1, v2 AS variable_2, i, j,
         CASE WHEN vx * vy > 0 THEN cxy / sqrt(vx * vy) END AS r FROM moments),
rounded AS (
  SELECT variable_1, variable_2, i, j, {_round('r', 4)} AS correlation, {_round('abs(r)', 4)} AS abs_correlation FROM corr)"""

PAIRWISE_CORRELATION_SQL = f"""WITH {SILVER_CTES}, {CORRELATION_CTE}
SELECT variable_1, variable_2, correlation, abs_correlation FROM rounded"""

STRONGEST_CORRELATIONS_SQL = f"""WITH {SILVER_CTES}, {CORRELATION_CTE}
SELECT variable_1, variable_2, correlation, abs_correlation FROM rounded WHERE abs_correlation >= 0.05
ORDER BY abs_correlation DESC, i, j"""

STRONGEST_PAIRS_TOP_SQL = f"""WITH {SILVER_CTES}, {CORRELATION_CTE}
SELECT row_number() OVER (ORDER BY abs_correlation DESC, i, j)::BIGINT AS rank,
       variable_1, variable_2, correlation, abs_correlation
FROM rounded WHERE abs_correlation >= 0.05 ORDER BY abs_correlation DESC, i, j LIMIT 5"""


def _level_text(col: str) -> str:
    types = dict(SURVEY_COLUMNS)
    if types.get(col) == "double":
        return f"CASE WHEN {col} = floor({col}) THEN CAST(CAST({col} AS BIGINT) AS VARCHAR) || '.0' ELSE CAST({col} AS VARCHAR) END"
    return f"CAST({col} AS VARCHAR)"


def _lifestyle_part(k: int, f: str) -> str:
    order = (
        "list_position(['None', 'Low', 'Moderate', 'High'], caffeine_category)::DOUBLE"
        if f == "caffeine_category"
        else f"{f}::DOUBLE"
    )
    return f"""SELECT {k} AS _f, {order} AS _o, '{f}' AS lifestyle_factor, {_level_text(f)} AS factor_level,
    {_round(_mean('sleep_quality_score'), 2)} AS avg_sleep_quality,
    {_round(_mean('sleep_duration_hrs'), 2)} AS avg_sleep_duration,
    {_round(_mean('cognitive_performance_score'), 2)} AS avg_cognitive_score,
    count(person_id) AS sample_count
  FROM valid WHERE {f} IS NOT NULL GROUP BY {f}"""


LIFESTYLE_IMPACT_SQL = f"""WITH {SILVER_CTES}
SELECT lifestyle_factor, factor_level, avg_sleep_quality, avg_sleep_duration, avg_cognitive_score, sample_count FROM (
""" + "\nUNION ALL\n".join(_lifestyle_part(k, f) for k, f in enumerate(LIFESTYLE_FACTORS)) + """
) ORDER BY _f, _o"""

_LEVELS = ", ".join(f"({k}, '{lv}')" for k, lv in enumerate(RISK_LEVELS))

RISK_PROFILES_SQL = f"""WITH {SILVER_CTES},
levels(_l, risk_level) AS (VALUES {_LEVELS}),
long AS (
  SELECT sleep_disorder_risk AS risk_level, unnest([
    {", ".join(f"{{'_k': {k}, 'feature': '{f}', 'v': {f}::DOUBLE}}" for k, f in enumerate(RISK_FEATURES))}
  ], recursive := true) FROM valid WHERE sleep_disorder_risk IN ({", ".join(f"'{lv}'" for lv in RISK_LEVELS)})),
sizes AS (SELECT sleep_disorder_risk AS risk_level, count(*) AS n FROM valid GROUP BY 1),
stats AS (
  SELECT risk_level, _k, feature, {_round(_mean('v'), 2)} AS mean_value, {_round('stddev_samp(v)', 2)} AS std_value
  FROM long GROUP BY risk_level, _k, feature),
features(_k, feature) AS (VALUES {", ".join(f"({k}, '{f}')" for k, f in enumerate(RISK_FEATURES))})
SELECT l.risk_level, f.feature, s.mean_value, s.std_value, coalesce(z.n, 0) AS sample_count
FROM levels l CROSS JOIN features f
LEFT JOIN stats s ON s.risk_level = l.risk_level AND s._k = f._k
LEFT JOIN sizes z ON z.risk_level = l.risk_level
ORDER BY l._l, f._k"""

PREVIEW_ROWS_SQL = "SELECT * FROM survey_responses ORDER BY received_at, file_name, line_no LIMIT 5"

_NUMERIC = [n for n, t in SURVEY_COLUMNS if t in ("bigint", "double")]

_NUM_LIST = ", ".join(
    f"{{'_k': {k}, 'column_name': '{c}', 'v': CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END}}"
    for k, c in enumerate(_NUMERIC)
)

_NUM_FRAME = ", ".join(f"({k}, '{c}')" for k, c in enumerate(_NUMERIC))

NUMERIC_SUMMARY_SQL = f"""WITH long AS (SELECT unnest([{_NUM_LIST}], recursive := true) FROM survey_responses),
cols(_k, column_name) AS (VALUES {_NUM_FRAME}),
s AS (
  SELECT _k, count(v) AS count, {_mean('v')} AS mean, stddev_samp(v) AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
  FROM long WHERE v IS NOT NULL GROUP BY _k)
SELECT c.column_name, coalesce(s.count, 0) AS count, s.mean, s.std, s.min, s.p25, s.p50, s.p75, s.max
FROM cols c LEFT JOIN s ON s._k = c._k ORDER BY c._k"""

_PROFILE_COLS = _ALL

SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {k + 1}::BIGINT AS position, '{c}' AS column_name, '{dict(SURVEY_COLUMNS + (('file_name', 'string'), ('line_no', 'bigint'), ('received_at', 'timestamp')))[c]}' AS data_type, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}))" if c in _DOUBLES else f"count({c})")
    + " AS non_null, count(*) AS row_count FROM survey_responses"
    for k, c in enumerate(_PROFILE_COLS)
)
