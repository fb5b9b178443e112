"""Reference SQL (DuckDB dialect) for the case-table jobs."""

from __future__ import annotations

_EDGE = r"'^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$'"


def _clean(c: str) -> str:
    t = f"lower(regexp_replace({c}, {_EDGE}, '', 'g'))"
    return f"CASE WHEN {t} IN ('', '?', 'n/a') THEN NULL ELSE {t} END"


_VALUES = ("A1", "A2", "A3", "A4", "A5", "class")

CLEAN_CASE_VALUES = (
    "SELECT id, "
    + ", ".join(f"{_clean(c)} AS {c}" for c in _VALUES)
    + ", recorded_at FROM cases"
)

_ORDER_LATEST = "recorded_at DESC, " + ", ".join(f"{c} ASC NULLS FIRST" for c in _VALUES)
_ORDER_FIRST = "recorded_at ASC, " + ", ".join(f"{c} ASC NULLS FIRST" for c in _VALUES)

LATEST_PER_ID = f"""
SELECT id, A1, A2, A3, A4, A5, class, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER_LATEST}) AS rn FROM cases WHERE id IS NOT NULL
) x WHERE rn = 1
"""

UPSERT_CASES = LATEST_PER_ID

ATTRIBUTE_LOOKUP = f"""
WITH l AS ({LATEST_PER_ID}),
     p AS (SELECT id, 'A1' AS field, A1 AS value FROM l UNION ALL SELECT id, 'A2', A2 FROM l
           UNION ALL SELECT id, 'A3', A3 FROM l UNION ALL SELECT id, 'A4', A4 FROM l
           UNION ALL SELECT id, 'A5', A5 FROM l),
     d AS (SELECT attribute_field_name AS field, arg_min(attribute_name, id) AS attribute_name
           FROM attribute_dictionary WHERE attribute_field_name IN ('A1', 'A2', 'A3', 'A4', 'A5')
           GROUP BY attribute_field_name)
SELECT p.id, p.field, d.attribute_name, p.value FROM p LEFT JOIN d ON p.field = d.field
"""

_WIDTHS = {"A1": 12, "A2": 8, "A3": 7, "A4": 7, "A5": 7, "class": 8}

TABLE_CONSTRAINTS = (
    "SELECT 'not_null' AS rule, 'id' AS column_name, CAST(NULL AS INTEGER) AS max_chars, "
    "CAST(count_if(id IS NULL) AS BIGINT) AS n_violations FROM cases\n"
    "UNION ALL SELECT 'unique', 'id', CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT) FROM "
    "(SELECT id FROM cases WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) r\n"
    + "\n".join(
        f"UNION ALL SELECT 'max_length', '{c}', {w}, CAST(count_if(length({c}) > {w}) AS BIGINT) FROM cases"
        for c, w in _WIDTHS.items()
    )
)

_FITS = " AND ".join(f"({c} IS NULL OR length({c}) <= {w})" for c, w in _WIDTHS.items())

LOAD_CASES_TABLE = f"""
SELECT id, A1, A2, A3, A4, A5, class FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER_FIRST}) AS rn
  FROM cases WHERE id IS NOT NULL AND {_FITS}
) x WHERE rn = 1
"""

TABLE_INSERT = """
SELECT id, attribute_name, attribute_field_name FROM attribute_dictionary
WHERE id IS NOT NULL
  AND (attribute_name IS NULL OR length(attribute_name) <= 25)
  AND (attribute_field_name IS NULL OR length(attribute_field_name) <= 25)
"""

TABLE_CREATE = """
SELECT * FROM (VALUES
  ('case_table', 'id', 1, 'bigint', false),
  ('case_table', 'A1', 2, 'varchar(12)', true),
  ('case_table', 'A2', 3, 'varchar(8)', true),
  ('case_table', 'A3', 4, 'varchar(7)', true),
  ('case_table', 'A4', 5, 'varchar(7)', true),
  ('case_table', 'A5', 6, 'varchar(7)', true),
  ('case_table', 'class', 7, 'varchar(8)', true),
  ('attribute', 'id', 1, 'bigint', false),
  ('attribute', 'attribute_name', 2, 'varchar(25)', true),
  ('attribute', 'attribute_field_name', 3, 'varchar(25)', true)
) t(table_name, column_name, position, data_type, nullable)
"""
