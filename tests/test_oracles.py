"""Each query against its reference SQL in DuckDB, over the whole sf0.01 tables."""

import pytest

from tests.compare import assert_same
from tierline.plans import log_queries as lq
from tierline.plans import log_sql
from tierline.plans import survey_queries as sq
from tierline.plans import survey_sql

SURVEY = ["survey_responses"]
LOGS = ["log_lines"]

CASES = [
    (sq.validate_and_flag, survey_sql.VALIDATE_AND_FLAG_SQL, SURVEY, ["_ingested_at", "_source_file", "_batch_id"]),
    (sq.range_rule_check, survey_sql.RANGE_RULE_CHECK_SQL, SURVEY, []),
    (sq.allowed_set_rule_check, survey_sql.ALLOWED_SET_RULE_CHECK_SQL, SURVEY, []),
    (sq.null_key_check, survey_sql.NULL_KEY_CHECK_SQL, SURVEY, []),
    (sq.keep_latest_per_person, survey_sql.KEEP_LATEST_PER_PERSON_SQL, SURVEY, []),
    (sq.bmi_category, survey_sql.BMI_CATEGORY_SQL, SURVEY, []),
    (sq.age_group, survey_sql.AGE_GROUP_SQL, SURVEY, []),
    (sq.sleep_efficiency, survey_sql.SLEEP_EFFICIENCY_SQL, SURVEY, []),
    (sq.caffeine_category, survey_sql.CAFFEINE_CATEGORY_SQL, SURVEY, []),
    (sq.reason_frequencies, survey_sql.REASON_FREQUENCIES_SQL, SURVEY, []),
    (sq.validation_tally, survey_sql.VALIDATION_TALLY_SQL, SURVEY, []),
    (sq.flagged_sample, survey_sql.FLAGGED_SAMPLE_SQL, SURVEY, []),
    (sq.rule_failure_counts, survey_sql.RULE_FAILURE_COUNTS_SQL, SURVEY, []),
    (sq.quarantine_rate_by_file, survey_sql.QUARANTINE_RATE_BY_FILE_SQL, SURVEY, []),
    (sq.dedup_displaced_valid, survey_sql.DEDUP_DISPLACED_VALID_SQL, SURVEY, []),
    (sq.pairwise_correlation, survey_sql.PAIRWISE_CORRELATION_SQL, SURVEY, []),
    (sq.strongest_correlations, survey_sql.STRONGEST_CORRELATIONS_SQL, SURVEY, []),
    (sq.strongest_pairs_top, survey_sql.STRONGEST_PAIRS_TOP_SQL, SURVEY, []),
    (sq.lifestyle_impact, survey_sql.LIFESTYLE_IMPACT_SQL, SURVEY, []),
    (sq.risk_profiles, survey_sql.RISK_PROFILES_SQL, SURVEY, []),
    (sq.preview_rows, survey_sql.PREVIEW_ROWS_SQL, SURVEY, []),
    (sq.schema_profile, survey_sql.SCHEMA_PROFILE_SQL, SURVEY, []),
    (sq.numeric_summary, survey_sql.NUMERIC_SUMMARY_SQL, SURVEY, []),
    (lq.log_parse, log_sql.LOG_PARSE_SQL, LOGS, []),
    (lq.log_status, log_sql.LOG_STATUS_SQL, LOGS, []),
    (lq.log_run_attribution, log_sql.LOG_RUN_ATTRIBUTION_SQL, LOGS, []),
    (lq.log_run_rollup, log_sql.LOG_RUN_ROLLUP_SQL, LOGS, []),
    (lq.log_layer_segments, log_sql.LOG_LAYER_SEGMENTS_SQL, LOGS, []),
    (lq.log_level_stats, log_sql.LOG_LEVEL_STATS_SQL, LOGS, []),
    (lq.log_search, log_sql.LOG_SEARCH_SQL, LOGS, []),
    (lq.failed_run_errors, log_sql.FAILED_RUN_ERRORS_SQL, LOGS, []),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,tables,ignore", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, sf, query, sql, tables, ignore):
    data_dir = str(data_root / sf)
    df = query(spark, data_dir)
    if ignore:
        df = df.drop(*ignore)
    assert_same(df, data_dir, sql, tables)
