"""Reference SQL (DuckDB dialect) for the model-store jobs over all stored trees."""

from __future__ import annotations

from .trips_sql import DECISION_ROWS

_NODES = "(SELECT DISTINCT ON (run_id, id) * FROM tree_nodes)"
_FEATURE = "CASE WHEN n.split.featureIndex BETWEEN 0 AND 4 THEN 'A' || CAST(n.split.featureIndex + 1 AS VARCHAR) END"

TREE_EXPLAIN = f"""
WITH RECURSIVE n AS {_NODES},
edges AS (SELECT run_id, id AS parent_id, unnest([leftChild, rightChild]) AS child FROM n),
par AS (SELECT run_id, child AS id, min(parent_id) AS parent_id FROM edges WHERE child >= 0 GROUP BY run_id, child),
d(run_id, id, depth) AS (
  SELECT n.run_id, n.id, 0 FROM n LEFT JOIN par p ON p.run_id = n.run_id AND p.id = n.id WHERE p.id IS NULL
  UNION ALL
  SELECT p.run_id, p.id, d.depth + 1 FROM d JOIN par p ON p.run_id = d.run_id AND p.parent_id = d.id
  WHERE d.depth < 64),
lab AS (SELECT DISTINCT ON (run_id, column_name, position) run_id, column_name, position, label FROM index_labels),
k AS (SELECT run_id, column_name, count(*) AS k FROM lab GROUP BY run_id, column_name),
codes AS (SELECT n.run_id, n.id, {_FEATURE} AS feature, unnest(n.split.leftCategoriesOrThreshold) AS code
          FROM n WHERE n.leftChild <> -1),
lv AS (SELECT c.run_id, c.id,
              list(CASE WHEN CAST(c.code AS INTEGER) = k.k THEN '<unseen>' ELSE l.label END ORDER BY c.code) AS left_values
       FROM codes c LEFT JOIN k ON k.run_id = c.run_id AND k.column_name = c.feature
                    LEFT JOIN lab l ON l.run_id = c.run_id AND l.column_name = c.feature AND l.position = CAST(c.code AS INTEGER)
       GROUP BY c.run_id, c.id)
SELECT n.run_id, CAST(n.id AS INTEGER) AS node_id, CAST(p.parent_id AS INTEGER) AS parent_id,
       CAST(d.depth AS INTEGER) AS depth, n.leftChild = -1 AS is_leaf,
       CASE WHEN n.leftChild <> -1 THEN {_FEATURE} END AS feature,
       CASE WHEN n.leftChild <> -1 THEN coalesce(lv.left_values, []) END AS left_values,
       cl.label AS prediction, n.impurity,
       CASE WHEN n.leftChild <> -1 THEN n.gain END AS gain, CAST(n.rawCount AS BIGINT) AS n_rows
FROM n LEFT JOIN par p ON p.run_id = n.run_id AND p.id = n.id
       LEFT JOIN d ON d.run_id = n.run_id AND d.id = n.id
       LEFT JOIN lv ON lv.run_id = n.run_id AND lv.id = n.id
       LEFT JOIN lab cl ON cl.run_id = n.run_id AND cl.column_name = 'class' AND cl.position = CAST(n.prediction AS INTEGER)
"""

TREE_NODE_CHECK = f"""
WITH n AS {_NODES},
saved AS (SELECT DISTINCT run_id FROM runs WHERE model_path IS NOT NULL),
lab AS (SELECT DISTINCT run_id, column_name, position FROM index_labels),
lc AS (SELECT run_id, column_name, count(*) AS k FROM lab GROUP BY run_id, column_name),
par AS (SELECT run_id, child AS id, count(*) AS n_parents
        FROM (SELECT run_id, unnest([leftChild, rightChild]) AS child FROM n) e WHERE child >= 0 GROUP BY run_id, child),
node_ok AS (
  SELECT n.run_id, n.id,
    coalesce(
      ((n.leftChild = -1 AND n.rightChild = -1)
       OR (n.leftChild > n.id AND n.rightChild > n.id AND l.id IS NOT NULL AND r.id IS NOT NULL
           AND n.rawCount = l.rawCount + r.rawCount AND {_FEATURE} IS NOT NULL
           AND n.split.numCategories = fk.k + 1
           AND coalesce(list_bool_and(list_transform(n.split.leftCategoriesOrThreshold,
                                                     lambda c: c >= 0 AND c < n.split.numCategories)), true)))
      AND (CASE WHEN n.id = 0 THEN coalesce(p.n_parents, 0) = 0 ELSE coalesce(p.n_parents, 0) = 1 END)
      AND n.prediction >= 0 AND n.prediction < coalesce(ck.k, 0), false) AS ok
  FROM n LEFT JOIN n l ON l.run_id = n.run_id AND l.id = n.leftChild
         LEFT JOIN n r ON r.run_id = n.run_id AND r.id = n.rightChild
         LEFT JOIN par p ON p.run_id = n.run_id AND p.id = n.id
         LEFT JOIN lc fk ON fk.run_id = n.run_id AND fk.column_name = {_FEATURE}
         LEFT JOIN lc ck ON ck.run_id = n.run_id AND ck.column_name = 'class'),
per AS (SELECT run_id, count(*) AS n_nodes, min(id) AS mn, max(id) AS mx, bool_and(ok) AS ok FROM node_ok GROUP BY run_id),
has AS (SELECT DISTINCT run_id FROM index_labels)
SELECT s.run_id, CAST(coalesce(per.n_nodes, 0) AS BIGINT) AS n_nodes,
       CASE WHEN coalesce(per.n_nodes, 0) = 0 THEN 'no_nodes'
            WHEN has.run_id IS NULL THEN 'no_labels'
            WHEN NOT (per.mn = 0 AND per.mx = per.n_nodes - 1 AND per.ok) THEN 'bad_structure' END AS problem
FROM saved s LEFT JOIN per ON per.run_id = s.run_id LEFT JOIN has ON has.run_id = s.run_id
"""

# The run the scoring queries use when none is given: the newest saved run
# (by run time, then run id) whose stored tree passes the store check.
DEFAULT_RUN = f"""
SELECT r.run_id FROM (SELECT DISTINCT run_id, run_ts FROM runs WHERE model_path IS NOT NULL) r
JOIN ({TREE_NODE_CHECK}) c ON c.run_id = r.run_id
WHERE c.problem IS NULL
ORDER BY r.run_ts DESC, r.run_id ASC LIMIT 1
"""


def _routed(decision_rows: str) -> str:
    """Every decision row walked from the root to a leaf of the default run's tree."""
    return f"""
WITH RECURSIVE
pick AS ({DEFAULT_RUN}),
n AS (SELECT DISTINCT ON (id) * FROM tree_nodes WHERE run_id = (SELECT run_id FROM pick)),
lab AS (SELECT DISTINCT ON (column_name, position) column_name, position, label
        FROM index_labels WHERE run_id = (SELECT run_id FROM pick)),
code AS (SELECT column_name, label, min(position) AS position FROM lab GROUP BY column_name, label),
k AS (SELECT column_name, count(*) AS k FROM lab GROUP BY column_name),
d AS ({decision_rows}),
vals AS (SELECT trip_id, CAST(class AS VARCHAR) AS actual,
                [CAST(A1 AS VARCHAR), CAST(A2 AS VARCHAR), CAST(A3 AS VARCHAR), CAST(A4 AS VARCHAR), CAST(A5 AS VARCHAR)] AS v
         FROM d),
per_feature AS (SELECT trip_id, actual, v, unnest(range(5)) AS i FROM vals),
codes AS (
  SELECT p.trip_id, p.actual,
         list(coalesce(c.position, kk.k, 0) ORDER BY p.i) AS codes
  FROM per_feature p
  LEFT JOIN code c ON c.column_name = 'A' || CAST(p.i + 1 AS VARCHAR) AND c.label = p.v[p.i + 1]
  LEFT JOIN k kk ON kk.column_name = 'A' || CAST(p.i + 1 AS VARCHAR)
  GROUP BY p.trip_id, p.actual),
walk(trip_id, node, path) AS (
  SELECT trip_id, 0, [0] FROM codes
  UNION ALL
  SELECT w.trip_id, s.nxt, list_append(w.path, s.nxt)
  FROM walk w
  JOIN (SELECT w2.trip_id, w2.node,
               CASE WHEN list_contains(n.split.leftCategoriesOrThreshold, CAST(c.codes[n.split.featureIndex + 1] AS DOUBLE))
                    THEN n.leftChild ELSE n.rightChild END AS nxt
        FROM walk w2 JOIN n ON n.id = w2.node JOIN codes c ON c.trip_id = w2.trip_id
        WHERE n.leftChild <> -1) s ON s.trip_id = w.trip_id AND s.node = w.node),
leaf AS (SELECT w.trip_id, w.node AS leaf_id, w.path FROM walk w JOIN n ON n.id = w.node WHERE n.leftChild = -1)
SELECT leaf.trip_id, CAST(leaf.leaf_id AS INTEGER) AS leaf_id, CAST(leaf.path AS INTEGER[]) AS path,
       cl.label AS predicted, codes.actual
FROM leaf JOIN n ON n.id = leaf.leaf_id JOIN codes ON codes.trip_id = leaf.trip_id
LEFT JOIN lab cl ON cl.column_name = 'class' AND cl.position = CAST(n.prediction AS INTEGER)
"""


ROUTED = _routed(DECISION_ROWS)

MODEL_LOAD_SCORE = f"SELECT trip_id, leaf_id, predicted, actual FROM ({ROUTED}) r"

PREDICTION_PATH = f"SELECT trip_id, path, predicted FROM ({ROUTED}) r"

LEAF_PROFILE = f"""
SELECT leaf_id, actual, predicted, CAST(count(*) AS BIGINT) AS n_rows FROM ({ROUTED}) r GROUP BY leaf_id, actual, predicted
"""

STORED_MODEL_ACCURACY = f"""
SELECT (SELECT run_id FROM ({DEFAULT_RUN}) p) AS run_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if(predicted = actual) AS BIGINT) AS n_correct,
       CASE WHEN count(*) > 0 THEN CAST(round(CAST(count_if(predicted = actual) AS DECIMAL(38, 10)) / count(*), 5) AS DOUBLE) END AS accuracy
FROM ({ROUTED}) r
"""

RANK_STORED_MODELS = f"""
WITH RECURSIVE
saved AS (SELECT DISTINCT ON (run_id) run_id, run_ts, accuracy FROM runs WHERE model_path IS NOT NULL),
good AS (SELECT run_id FROM ({TREE_NODE_CHECK}) c WHERE problem IS NULL),
n AS (SELECT * FROM {_NODES} x WHERE run_id IN (SELECT run_id FROM good)),
lab AS (SELECT DISTINCT ON (run_id, column_name, position) run_id, column_name, position, label FROM index_labels),
code AS (SELECT run_id, column_name, label, min(position) AS position FROM lab GROUP BY run_id, column_name, label),
k AS (SELECT run_id, column_name, count(*) AS k FROM lab GROUP BY run_id, column_name),
p AS (SELECT [CAST(A1 AS VARCHAR), CAST(A2 AS VARCHAR), CAST(A3 AS VARCHAR), CAST(A4 AS VARCHAR), CAST(A5 AS VARCHAR)] AS v,
             CAST(class AS VARCHAR) AS actual, count(*) AS n FROM ({DECISION_ROWS}) d GROUP BY ALL),
walk(run_id, v, node) AS (
  SELECT good.run_id, q.v, 0 FROM good, (SELECT DISTINCT v FROM p) q
  UNION ALL
  SELECT w.run_id, w.v,
         CASE WHEN list_contains(n.split.leftCategoriesOrThreshold, CAST(coalesce(c.position, k.k, 0) AS DOUBLE))
              THEN n.leftChild ELSE n.rightChild END
  FROM walk w JOIN n ON n.run_id = w.run_id AND n.id = w.node AND n.leftChild <> -1
       LEFT JOIN code c ON c.run_id = w.run_id AND c.column_name = {_FEATURE} AND c.label = w.v[n.split.featureIndex + 1]
       LEFT JOIN k ON k.run_id = w.run_id AND k.column_name = {_FEATURE}),
hits AS (
  SELECT w.run_id, CAST(sum(p.n) AS BIGINT) AS n_correct
  FROM walk w JOIN n ON n.run_id = w.run_id AND n.id = w.node AND n.leftChild = -1
       JOIN lab cl ON cl.run_id = w.run_id AND cl.column_name = 'class' AND cl.position = CAST(n.prediction AS INTEGER)
       JOIN p ON p.v = w.v AND p.actual = cl.label
  GROUP BY w.run_id),
scored AS (
  SELECT s.run_id, (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM p) AS n_rows, coalesce(h.n_correct, 0) AS n_correct,
         CAST(row_number() OVER (ORDER BY coalesce(h.n_correct, 0) DESC, s.run_ts DESC, s.run_id) AS INTEGER) AS rank
  FROM saved s JOIN good USING (run_id) LEFT JOIN hits h USING (run_id))
SELECT s.run_id, x.n_rows, x.n_correct,
       CASE WHEN x.n_rows > 0 THEN CAST(round(CAST(x.n_correct AS DECIMAL(38, 10)) / x.n_rows, 5) AS DOUBLE) END AS accuracy,
       s.accuracy AS logged_accuracy, x.rank
FROM saved s LEFT JOIN scored x USING (run_id)
"""

UNSEEN_CATEGORIES = f"""
WITH pick AS ({DEFAULT_RUN}),
d AS ({DECISION_ROWS}),
p AS (SELECT 'A1' AS column_name, CAST(A1 AS VARCHAR) AS value FROM d
      UNION ALL SELECT 'A2', CAST(A2 AS VARCHAR) FROM d UNION ALL SELECT 'A3', CAST(A3 AS VARCHAR) FROM d
      UNION ALL SELECT 'A4', CAST(A4 AS VARCHAR) FROM d UNION ALL SELECT 'A5', CAST(A5 AS VARCHAR) FROM d
      UNION ALL SELECT 'class', CAST(class AS VARCHAR) FROM d),
known AS (SELECT DISTINCT column_name, label FROM index_labels WHERE run_id = (SELECT run_id FROM pick))
SELECT p.column_name, p.value, CAST(count(*) AS BIGINT) AS n_rows FROM p
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.column_name = p.column_name AND k.label = p.value)
GROUP BY p.column_name, p.value
"""

_VALID_TRIPS = """
SELECT DISTINCT trip_id FROM trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2026-03-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2026-04-01 00:00:00'
  AND NOT (tpep_dropoff_datetime < tpep_pickup_datetime)
"""

STREAM_SCORE_TRIPS = f"""
SELECT trip_id, leaf_id, predicted FROM ({ROUTED}) r WHERE trip_id IN ({_VALID_TRIPS})
"""
