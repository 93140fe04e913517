"""Reference SQL for the log queries, for DuckDB over tables registered as views.

Each constant states in plain SQL what the query of the same name returns; windows over
a whole host are fine here, since this only checks results on small tables.
"""

from __future__ import annotations

_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _t(x: str) -> str:
    return _TRIM.format(x=x)


# Parsed records of lines with at least five ' | '-separated fields.
RECORDS_CTE = f"""split AS (
  SELECT host, log_file, line_no, string_split(line, ' | ') AS p, len(string_split(line, ' | ')) AS n FROM log_lines),
fields AS (
  SELECT host, log_file, line_no, p, n,
    {_t("CASE WHEN n >= 7 THEN array_to_string(p[7:], ' | ') WHEN n = 6 THEN p[6] ELSE p[5] END")} AS msg
  FROM split WHERE n >= 5),
records AS (
  SELECT host, log_file, line_no,
    {_t("p[1]")} AS ts,
    lower({_t("p[2]")}) AS level,
    nullif(CASE WHEN n >= 6 THEN {_t("p[3]")} ELSE regexp_extract(msg, '\\[run_id=([0-9a-f]+)\\]', 1) END, '') AS run_id,
    CASE WHEN n >= 7 THEN lower({_t("p[4]")}) WHEN n = 6 THEN 'general'
         ELSE coalesce(nullif(regexp_extract(lower(msg), '^\\[(bronze|silver|gold)\\]', 1), ''), 'general') END AS layer,
    {_t("CASE WHEN n >= 7 THEN p[5] WHEN n = 6 THEN p[4] ELSE p[3] END")} AS module,
    {_t("CASE WHEN n >= 7 THEN p[6] WHEN n = 6 THEN p[5] ELSE p[4] END")} AS func,
    msg
  FROM fields)"""

_STATUS = """CASE WHEN contains(lower(msg), 'pipeline complete') THEN 'success'
  WHEN contains(lower(msg), 'pipeline failed') THEN 'failed'
  WHEN contains(lower(msg), '[dry-run]') THEN 'dry_run' END"""

# Records with their run group (carried forward per host) and status.
GROUPED_CTE = f"""{RECORDS_CTE},
grouped AS (
  SELECT *, coalesce(last_value(run_id IGNORE NULLS) OVER (
      PARTITION BY host ORDER BY log_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'no-id') AS run_group,
    {_STATUS} AS status
  FROM records)"""

LOG_PARSE_SQL = f"WITH {RECORDS_CTE} SELECT host, log_file, line_no, ts, level, run_id, layer, module, func, msg FROM records"

LOG_STATUS_SQL = f"WITH {RECORDS_CTE} SELECT log_file, line_no, {_STATUS} AS status FROM records"

LOG_RUN_ATTRIBUTION_SQL = f"WITH {GROUPED_CTE} SELECT host, log_file, line_no, run_group FROM grouped"

LOG_RUN_ROLLUP_SQL = f"""WITH {GROUPED_CTE}
SELECT host, run_group AS run_id, count(*) AS line_count,
  arg_min(ts, (log_file, line_no)) AS first_ts, arg_max(ts, (log_file, line_no)) AS last_ts,
  coalesce(arg_max(status, (log_file, line_no)) FILTER (WHERE status IS NOT NULL), 'running') AS status
FROM grouped GROUP BY host, run_group"""

LOG_LAYER_SEGMENTS_SQL = f"""WITH {GROUPED_CTE},
marked AS (
  SELECT *, CASE WHEN lag(layer) OVER (PARTITION BY host, run_group ORDER BY log_file, line_no) IS NOT DISTINCT FROM layer
                 THEN 0 ELSE 1 END AS st
  FROM grouped),
numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY host, run_group ORDER BY log_file, line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment_no
  FROM marked)
SELECT host, run_group AS run_id, segment_no::BIGINT AS segment_no, any_value(layer) AS layer, count(*) AS line_count
FROM numbered GROUP BY host, run_group, segment_no"""

LOG_LEVEL_STATS_SQL = f"""WITH {GROUPED_CTE}
SELECT count(*) AS total, count(*) FILTER (WHERE level = 'debug') AS debug, count(*) FILTER (WHERE level = 'info') AS info,
  count(*) FILTER (WHERE level = 'warning') AS warning, count(*) FILTER (WHERE level IN ('error', 'critical')) AS error,
  count(DISTINCT (host, run_group)) AS runs
FROM grouped"""

LOG_SEARCH_SQL = f"""WITH {RECORDS_CTE}
SELECT host, log_file, line_no, ts, msg FROM records WHERE level = 'error' AND contains(lower(msg), 'failed')"""

FAILED_RUN_ERRORS_SQL = f"""WITH {GROUPED_CTE},
runs AS (
  SELECT host, run_group, arg_max(ts, (log_file, line_no)) AS last_ts,
    coalesce(arg_max(status, (log_file, line_no)) FILTER (WHERE status IS NOT NULL), 'running') AS status,
    count(*) FILTER (WHERE level IN ('error', 'critical')) AS error_lines,
    arg_max(msg, (log_file, line_no)) FILTER (WHERE level IN ('error', 'critical')) AS last_error
  FROM grouped GROUP BY host, run_group)
SELECT host, run_group AS run_id, last_ts, error_lines, last_error FROM runs WHERE status = 'failed'"""
