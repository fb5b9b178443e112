"""Reference SQL (DuckDB dialect) for the trip jobs, over views named after the tables.

Each constant states in plain SQL what the job of the same name returns, so
the tests can compare the Spark job with an independent engine.
"""

from __future__ import annotations

from ..functions.draws import poisson_sql, uniform_sql

# NaN test by text: DuckDB's isnan() misses NaNs stored with the sign bit set.

# One decision row per trip id, complete rows only.
DECISION_ROWS = """
SELECT DISTINCT trip_id,
       passenger_count AS A1, RatecodeID AS A2, payment_type AS A3,
       CAST(CASE WHEN tip_amount > 0 OR (CAST(tip_amount AS VARCHAR) ILIKE '%nan%') THEN 1 ELSE 0 END AS INTEGER) AS A4,
       airport_fee AS A5, VendorID AS class
FROM trips
WHERE passenger_count IS NOT NULL AND NOT (CAST(passenger_count AS VARCHAR) ILIKE '%nan%')
  AND RatecodeID IS NOT NULL AND NOT (CAST(RatecodeID AS VARCHAR) ILIKE '%nan%')
  AND payment_type IS NOT NULL
  AND airport_fee IS NOT NULL AND NOT (CAST(airport_fee AS VARCHAR) ILIKE '%nan%')
  AND VendorID IS NOT NULL
"""

SCAN_PARQUET = "SELECT * FROM trips"

SELECT_COLUMNS = "SELECT passenger_count, RatecodeID, payment_type, tip_amount, airport_fee, VendorID FROM trips"

RENAME_COLUMNS = """
SELECT trip_id, passenger_count AS A1, RatecodeID AS A2, payment_type AS A3,
       tip_amount AS A4, airport_fee AS A5, VendorID AS class
FROM trips
"""

BINARIZE = """
SELECT trip_id, tip_amount,
       CAST(CASE WHEN tip_amount > 0 OR (CAST(tip_amount AS VARCHAR) ILIKE '%nan%') THEN 1 ELSE 0 END AS INTEGER) AS tip_flag
FROM trips
"""

FILTER_NOT_NULL = "SELECT trip_id, passenger_count FROM trips WHERE passenger_count IS NOT NULL"

FILTER_CLASS = "SELECT trip_id, VendorID FROM trips WHERE VendorID = 6"

DROP_INCOMPLETE = """
SELECT trip_id, passenger_count, RatecodeID, payment_type, tip_amount, airport_fee, VendorID
FROM trips
WHERE passenger_count IS NOT NULL AND NOT (CAST(passenger_count AS VARCHAR) ILIKE '%nan%')
  AND RatecodeID IS NOT NULL AND NOT (CAST(RatecodeID AS VARCHAR) ILIKE '%nan%')
  AND payment_type IS NOT NULL
  AND tip_amount IS NOT NULL AND NOT (CAST(tip_amount AS VARCHAR) ILIKE '%nan%')
  AND airport_fee IS NOT NULL AND NOT (CAST(airport_fee AS VARCHAR) ILIKE '%nan%')
  AND VendorID IS NOT NULL
"""

NULL_PROFILE = """
SELECT 'A1' AS column_name, CAST(count_if(passenger_count IS NULL) AS BIGINT) AS n_null,
       CAST(count_if((CAST(passenger_count AS VARCHAR) ILIKE '%nan%')) AS BIGINT) AS n_nan FROM trips
UNION ALL SELECT 'A2', CAST(count_if(RatecodeID IS NULL) AS BIGINT), CAST(count_if((CAST(RatecodeID AS VARCHAR) ILIKE '%nan%')) AS BIGINT) FROM trips
UNION ALL SELECT 'A3', CAST(count_if(payment_type IS NULL) AS BIGINT), CAST(0 AS BIGINT) FROM trips
UNION ALL SELECT 'A4', CAST(count_if(tip_amount IS NULL) AS BIGINT), CAST(count_if((CAST(tip_amount AS VARCHAR) ILIKE '%nan%')) AS BIGINT) FROM trips
UNION ALL SELECT 'A5', CAST(count_if(airport_fee IS NULL) AS BIGINT), CAST(count_if((CAST(airport_fee AS VARCHAR) ILIKE '%nan%')) AS BIGINT) FROM trips
UNION ALL SELECT 'class', CAST(count_if(VendorID IS NULL) AS BIGINT), CAST(0 AS BIGINT) FROM trips
"""

DISTINCT_PROFILE = """
SELECT CAST(count(DISTINCT passenger_count) AS BIGINT) AS A1,
       CAST(count(DISTINCT RatecodeID) AS BIGINT) AS A2,
       CAST(count(DISTINCT payment_type) AS BIGINT) AS A3,
       CAST(count(DISTINCT CASE WHEN tip_amount > 0 OR (CAST(tip_amount AS VARCHAR) ILIKE '%nan%') THEN 1 ELSE 0 END) AS BIGINT) AS A4,
       CAST(count(DISTINCT airport_fee) AS BIGINT) AS A5,
       CAST(count(DISTINCT VendorID) AS BIGINT) AS class
FROM trips
"""

ROW_COUNT = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(passenger_count) AS BIGINT) AS n_with_a1,
       CAST(count_if(VendorID = 1) AS BIGINT) AS n_in_class
FROM trips
"""

CLASS_COUNTS = f"""
SELECT class, CAST(count(*) AS BIGINT) AS n FROM ({DECISION_ROWS}) d GROUP BY class
"""

CLASS_LABELS = f"SELECT DISTINCT CAST(class AS VARCHAR) AS label FROM ({DECISION_ROWS}) d"

MINORITY_CLASS = f"""
SELECT class, n FROM ({CLASS_COUNTS}) c ORDER BY n ASC, class DESC LIMIT 1
"""

MAJORITY_CLASS = f"""
SELECT class, n FROM ({CLASS_COUNTS}) c ORDER BY n DESC, class ASC LIMIT 1
"""

LIMIT_ROWS = f"""
SELECT trip_id, A1, A2, A3, A4, A5, class FROM ({DECISION_ROWS}) d ORDER BY trip_id LIMIT 100
"""

UNION_ALL = f"""
WITH d AS ({DECISION_ROWS}),
     rare AS (SELECT class FROM ({MINORITY_CLASS}) m)
SELECT trip_id, A1, A2, A3, A4, A5, class FROM d
UNION ALL
SELECT trip_id, A1, A2, A3, A4, A5, class FROM d WHERE class IN (SELECT class FROM rare)
"""


def _profile_column(name: str, floating: bool) -> str:
    nan = f"count_if(CAST({name} AS VARCHAR) ILIKE '%nan%')" if floating else "0"
    return (
        f"SELECT '{name}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
        f"CAST(count_if({name} IS NULL) AS BIGINT) AS n_null, CAST({nan} AS BIGINT) AS n_nan, "
        f"CAST(count(DISTINCT {name}) AS BIGINT) AS n_distinct FROM trips"
    )


_TRIP_COLUMNS = (
    ("trip_id", False), ("VendorID", False), ("tpep_pickup_datetime", False), ("tpep_dropoff_datetime", False),
    ("passenger_count", True), ("trip_distance", True), ("RatecodeID", True), ("store_and_fwd_flag", False),
    ("PULocationID", False), ("DOLocationID", False), ("payment_type", False), ("fare_amount", True),
    ("extra", True), ("mta_tax", True), ("tip_amount", True), ("tolls_amount", True),
    ("improvement_surcharge", True), ("total_amount", True), ("congestion_surcharge", True), ("airport_fee", True),
)

PROFILE_TABLE = "\nUNION ALL\n".join(_profile_column(n, f) for n, f in _TRIP_COLUMNS)

ROOT_IMPURITY = f"""
WITH c AS ({CLASS_COUNTS}), t AS (SELECT sum(n) AS total FROM c)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_classes,
       CASE WHEN count(*) > 0 THEN 1 - sum((n / total) * (n / total)) END AS gini,
       CASE WHEN count(*) > 0 THEN -sum((n / total) * log2(n / total)) END AS entropy
FROM c, t
"""

PATTERN_WEIGHTS = f"""
SELECT A1, A2, A3, A4, A5, class, CAST(count(*) AS BIGINT) AS n
FROM ({DECISION_ROWS}) d GROUP BY A1, A2, A3, A4, A5, class
"""

PATTERN_CONFLICTS = f"""
SELECT A1, A2, A3, A4, A5, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_labels,
       CAST(max(n) AS BIGINT) AS n_majority
FROM ({PATTERN_WEIGHTS}) p GROUP BY A1, A2, A3, A4, A5 HAVING count(*) >= 2
"""

BINS_CHECK = f"""
WITH d AS ({DECISION_ROWS}),
     k AS (
       SELECT 'A1' AS feature, count(DISTINCT A1) AS n FROM d
       UNION ALL SELECT 'A2', count(DISTINCT A2) FROM d
       UNION ALL SELECT 'A3', count(DISTINCT A3) FROM d
       UNION ALL SELECT 'A4', count(DISTINCT A4) FROM d
       UNION ALL SELECT 'A5', count(DISTINCT A5) FROM d)
SELECT feature, CAST(n AS BIGINT) AS n_categories, CAST(n + 1 AS BIGINT) AS bins_needed, n + 1 <= 32 AS fits FROM k
"""

_TEXT_PAIRS = f"""
WITH d AS ({DECISION_ROWS})
SELECT trip_id, 'A1' AS column_name, CAST(A1 AS VARCHAR) AS label FROM d
UNION ALL SELECT trip_id, 'A2', CAST(A2 AS VARCHAR) FROM d
UNION ALL SELECT trip_id, 'A3', CAST(A3 AS VARCHAR) FROM d
UNION ALL SELECT trip_id, 'A4', CAST(A4 AS VARCHAR) FROM d
UNION ALL SELECT trip_id, 'A5', CAST(A5 AS VARCHAR) FROM d
UNION ALL SELECT trip_id, 'class', CAST(class AS VARCHAR) FROM d
"""

CATEGORY_INDEX_MAP = f"""
WITH p AS ({_TEXT_PAIRS}),
     c AS (SELECT column_name, label, CAST(count(*) AS BIGINT) AS n FROM p GROUP BY column_name, label)
SELECT column_name, label,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, label ASC) - 1 AS INTEGER) AS position, n
FROM c
"""

INDEX_CATEGORIES = f"""
WITH p AS ({_TEXT_PAIRS}), m AS ({CATEGORY_INDEX_MAP}),
     coded AS (SELECT p.trip_id, p.column_name, CAST(m.position AS DOUBLE) AS code
               FROM p JOIN m ON p.column_name = m.column_name AND p.label = m.label)
SELECT trip_id,
       max(code) FILTER (WHERE column_name = 'A1') AS A1_index,
       max(code) FILTER (WHERE column_name = 'A2') AS A2_index,
       max(code) FILTER (WHERE column_name = 'A3') AS A3_index,
       max(code) FILTER (WHERE column_name = 'A4') AS A4_index,
       max(code) FILTER (WHERE column_name = 'A5') AS A5_index,
       max(code) FILTER (WHERE column_name = 'class') AS class_index
FROM coded GROUP BY trip_id
"""

ASSEMBLE_FEATURES = f"""
SELECT trip_id, [A1_index, A2_index, A3_index, A4_index, A5_index] AS features, class_index
FROM ({INDEX_CATEGORIES}) i
"""

ENCODE_UNSEEN_KEEP = f"""
WITH d AS (
  SELECT DISTINCT t.trip_id, t.tpep_pickup_datetime AS pickup, d.A1, d.A2, d.A3, d.A4, d.A5
  FROM ({DECISION_ROWS}) d JOIN trips t ON t.trip_id = d.trip_id),
p AS (
  SELECT trip_id, pickup, 'A1' AS column_name, CAST(A1 AS VARCHAR) AS label FROM d
  UNION ALL SELECT trip_id, pickup, 'A2', CAST(A2 AS VARCHAR) FROM d
  UNION ALL SELECT trip_id, pickup, 'A3', CAST(A3 AS VARCHAR) FROM d
  UNION ALL SELECT trip_id, pickup, 'A4', CAST(A4 AS VARCHAR) FROM d
  UNION ALL SELECT trip_id, pickup, 'A5', CAST(A5 AS VARCHAR) FROM d),
c AS (SELECT column_name, label, count(*) AS n FROM p WHERE pickup < TIMESTAMP '2026-03-22 00:00:00'
      GROUP BY column_name, label),
m AS (SELECT column_name, label, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, label) - 1 AS position FROM c),
k AS (SELECT column_name, count(*) AS k FROM m GROUP BY column_name),
coded AS (
  SELECT p.trip_id, p.column_name, CAST(coalesce(m.position, k.k, 0) AS DOUBLE) AS code
  FROM p LEFT JOIN m ON p.column_name = m.column_name AND p.label = m.label
         LEFT JOIN k ON p.column_name = k.column_name
  WHERE p.pickup >= TIMESTAMP '2026-03-22 00:00:00')
SELECT trip_id,
       max(code) FILTER (WHERE column_name = 'A1') AS A1_index,
       max(code) FILTER (WHERE column_name = 'A2') AS A2_index,
       max(code) FILTER (WHERE column_name = 'A3') AS A3_index,
       max(code) FILTER (WHERE column_name = 'A4') AS A4_index,
       max(code) FILTER (WHERE column_name = 'A5') AS A5_index
FROM coded GROUP BY trip_id
"""

PREPARE_DECISION_TABLE = f"SELECT trip_id, A1, A2, A3, A4, A5, class FROM ({DECISION_ROWS}) d"

RANDOM_SPLIT = f"""
SELECT trip_id, CASE WHEN {uniform_sql('split', 42, 'trip_id')} < 0.7 THEN 'train' ELSE 'test' END AS part
FROM ({DECISION_ROWS}) d
"""

SAMPLE_WITHOUT_REPLACEMENT = f"""
SELECT trip_id FROM ({DECISION_ROWS}) d WHERE {uniform_sql('sample', 42, 'trip_id')} < 0.1
"""

SAMPLE_WITH_REPLACEMENT = f"""
SELECT trip_id, copies FROM (
  SELECT trip_id, CAST({poisson_sql('u', 2.5)} AS INTEGER) AS copies
  FROM (SELECT trip_id, {uniform_sql('sample', 42, 'trip_id')} AS u FROM ({DECISION_ROWS}) d) x
) y WHERE copies >= 1
"""

OVERSAMPLE = f"""
WITH d AS ({DECISION_ROWS}),
     c AS (SELECT class, count(*) AS n FROM d GROUP BY class),
     f AS (SELECT class, (SELECT max(n) FROM c) / n AS factor FROM c)
SELECT d.trip_id, d.class,
       CAST(floor(f.factor) + CASE WHEN {uniform_sql('rebalance', 42, 'd.trip_id')} < f.factor - floor(f.factor)
                                  THEN 1 ELSE 0 END AS INTEGER) AS copies
FROM d JOIN f ON d.class = f.class
"""

UNDERSAMPLE = f"""
WITH d AS ({DECISION_ROWS}),
     c AS (SELECT class, count(*) AS n FROM d GROUP BY class),
     f AS (SELECT class, (SELECT min(n) FROM c) / n AS keep FROM c)
SELECT d.trip_id, d.class FROM d JOIN f ON d.class = f.class
WHERE {uniform_sql('rebalance', 42, 'd.trip_id')} < f.keep
"""

REBALANCE_TRAINING_SET = f"""
WITH d AS (SELECT * FROM ({DECISION_ROWS}) x WHERE {uniform_sql('split', 42, 'trip_id')} < 0.7),
     c AS (SELECT class, count(*) AS n FROM d GROUP BY class),
     f AS (SELECT class, (SELECT max(n) FROM c) / n AS factor FROM c)
SELECT d.trip_id, d.class,
       CAST(floor(f.factor) + CASE WHEN {uniform_sql('rebalance', 42, 'd.trip_id')} < f.factor - floor(f.factor)
                                  THEN 1 ELSE 0 END AS INTEGER) AS copies
FROM d JOIN f ON d.class = f.class
"""

APPROX_CLASS_SHARE_EXACT = f"""
WITH s AS (SELECT class FROM ({DECISION_ROWS}) d WHERE {uniform_sql('sample', 42, 'trip_id')} < 0.01)
SELECT class, count(*) / (SELECT count(*) FROM s) AS share FROM s GROUP BY class
"""

DEDUPE_TRIPS = """
SELECT trip_id, any_value(VendorID) AS VendorID, any_value(tpep_pickup_datetime) AS tpep_pickup_datetime,
       any_value(total_amount) AS total_amount, CAST(count(*) AS BIGINT) AS n_copies
FROM trips GROUP BY trip_id
"""

_REASON = """
CASE WHEN tpep_pickup_datetime IS NULL
       OR tpep_pickup_datetime < TIMESTAMP '2026-03-01 00:00:00'
       OR tpep_pickup_datetime >= TIMESTAMP '2026-04-01 00:00:00' THEN 'pickup_outside_month'
     WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup' END
"""

QUARANTINE_TRIPS = f"""
SELECT trip_id, reason, tpep_pickup_datetime, tpep_dropoff_datetime FROM (
  SELECT DISTINCT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, {_REASON} AS reason FROM trips) t
WHERE reason IS NOT NULL
"""

INGEST_TRIP_FILES = f"""
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM (SELECT DISTINCT * FROM trips) t
WHERE {_REASON} IS NULL
"""

STREAM_TRIP_INGEST = f"""
SELECT DISTINCT trip_id, VendorID, tpep_pickup_datetime, PULocationID, payment_type, total_amount
FROM trips WHERE {_REASON} IS NULL
"""

STREAM_CLASS_COUNTS = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, VendorID, CAST(count(*) AS BIGINT) AS n_trips
FROM (SELECT DISTINCT trip_id, tpep_pickup_datetime, VendorID FROM trips) t
GROUP BY 1, 2
"""
