"""Reference SQL (DuckDB dialect) for the run-table and run-log jobs."""

from __future__ import annotations

from ..operators.runlog import LINE_PATTERN

_RUNS = "(SELECT DISTINCT * FROM runs)"

MODEL_TOP_N = f"""
SELECT CAST(row_number() OVER (ORDER BY run_ts DESC, run_id ASC) - 1 AS INTEGER) AS position,
       run_id, run_ts, model_path, accuracy, depth, criterion, sampling
FROM {_RUNS} r WHERE model_path IS NOT NULL
ORDER BY run_ts DESC, run_id ASC LIMIT 10
"""

MODEL_PICK = f"""
SELECT CAST(0 AS INTEGER) AS position, run_id, model_path
FROM {_RUNS} r WHERE model_path IS NOT NULL ORDER BY run_ts DESC, run_id ASC LIMIT 1
"""

LATEST_MODEL_PER_SAMPLING = f"""
SELECT sampling, run_id, run_ts, model_path, accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY sampling ORDER BY run_ts DESC, run_id ASC) AS rn
  FROM {_RUNS} r WHERE model_path IS NOT NULL
) x WHERE rn = 1
"""

RUN_SUMMARY = f"""
SELECT criterion, sampling, depth, CAST(count(*) AS BIGINT) AS n_runs,
       CAST(count(accuracy) AS BIGINT) AS n_scored, avg(accuracy) AS mean_accuracy, max(accuracy) AS max_accuracy
FROM {_RUNS} r GROUP BY criterion, sampling, depth
"""

RUN_TABLE_MERGE = f"SELECT run_id, run_ts, accuracy, depth, criterion, seed, sampling, model_path FROM {_RUNS} r"

RUN_LOG_APPEND = f"""
SELECT run_id,
       strftime(run_ts, '%Y-%m-%d %H:%M:%S') || ' | accuracy = ' ||
       coalesce(printf('%.5f', accuracy), 'nan') || ' | depth = ' || coalesce(CAST(depth AS VARCHAR), 'None') ||
       ' | criterion = ' || criterion || ' | seed = ' || CAST(seed AS VARCHAR) || ' | sampling = ' || sampling AS line
FROM {_RUNS} r
"""

_CLEAN = r"regexp_replace(line, '^[\s\x0B\p{Z}]+|[\s\x0B\p{Z}]+$', '', 'g')"
_PAT = LINE_PATTERN.replace("'", "''")

PARSE_RUN_LOG = f"""
WITH c AS (SELECT line_id, log_file, line_no, {_CLEAN} AS l FROM run_log_lines),
     g AS (SELECT line_id, log_file, line_no, regexp_matches(l, '{_PAT}') AS ok,
                  regexp_extract(l, '{_PAT}', 1) AS ts, regexp_extract(l, '{_PAT}', 2) AS acc,
                  regexp_extract(l, '{_PAT}', 3) AS dep, regexp_extract(l, '{_PAT}', 4) AS criterion,
                  regexp_extract(l, '{_PAT}', 5) AS seed, regexp_extract(l, '{_PAT}', 6) AS sampling FROM c)
SELECT line_id, log_file, line_no, try_cast(ts AS TIMESTAMP) AS run_ts,
       CASE WHEN acc = 'nan' THEN NULL ELSE try_cast(acc AS DOUBLE) END AS accuracy,
       CASE WHEN dep = 'None' THEN NULL ELSE try_cast(dep AS INTEGER) END AS depth,
       criterion, try_cast(seed AS BIGINT) AS seed, sampling
FROM g
WHERE ok AND try_cast(ts AS TIMESTAMP) IS NOT NULL AND try_cast(seed AS BIGINT) IS NOT NULL
  AND (acc = 'nan' OR try_cast(acc AS DOUBLE) IS NOT NULL)
  AND (dep = 'None' OR try_cast(dep AS INTEGER) IS NOT NULL)
"""

STREAM_RUN_LOG = PARSE_RUN_LOG
