"""Declared tables in the session catalog: typed, width-limited, keyed.

Parquet tables in Spark's session catalog keep ``VARCHAR(n)`` widths but not
``NOT NULL``; the not-null columns are therefore recorded as a table property
and checked, together with widths and key uniqueness, before rows are
inserted.  A namespace is created if missing and dropped only on request.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_NULL_PROPERTY = "tabletree.not_null"

# Declared case table: key, then five attributes and the class, with widths.
CASE_TABLE_COLUMNS = (
    ("id", "BIGINT", False),
    ("A1", "VARCHAR(12)", True),
    ("A2", "VARCHAR(8)", True),
    ("A3", "VARCHAR(7)", True),
    ("A4", "VARCHAR(7)", True),
    ("A5", "VARCHAR(7)", True),
    ("class", "VARCHAR(8)", True),
)

# Declared attribute dictionary.
ATTRIBUTE_TABLE_COLUMNS = (
    ("id", "BIGINT", False),
    ("attribute_name", "VARCHAR(25)", True),
    ("attribute_field_name", "VARCHAR(25)", True),
)


def create_namespace(spark: SparkSession, namespace: str, location: str, drop_existing: bool = False) -> None:
    if drop_existing:
        spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location.rstrip('/')}/{namespace}.db'")


def create_table(
    spark: SparkSession, table: str, columns: Sequence[tuple[str, str, bool]], location: str | None = None
) -> None:
    """``CREATE TABLE`` with declared types; not-null columns go to a table property."""
    body = ", ".join(f"`{n}` {t}{'' if nullable else ' NOT NULL'}" for n, t, nullable in columns)
    not_null = ",".join(n for n, _, nullable in columns if not nullable)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({body}) USING parquet{where} "
        f"TBLPROPERTIES ('{NOT_NULL_PROPERTY}' = '{not_null}')"
    )


def declared_columns(spark: SparkSession, table: str) -> list[tuple[str, int, str, bool]]:
    """(column, position from 1, declared type, nullable) read back from the catalog."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    not_null = set(filter(None, props.get(NOT_NULL_PROPERTY, "").split(",")))
    out = []
    for r in spark.sql(f"DESCRIBE TABLE {table}").collect():
        name = r["col_name"]
        if not name or name.startswith("#"):
            break
        out.append((name, len(out) + 1, r["data_type"], name not in not_null))
    return out


def widths_of(columns: Sequence[tuple[str, str, bool]]) -> dict[str, int]:
    """Declared VARCHAR widths by column."""
    out = {}
    for name, dtype, _ in columns:
        upper = dtype.upper()
        if upper.startswith("VARCHAR(") or upper.startswith("CHAR("):
            out[name] = int(upper[upper.index("(") + 1 : upper.index(")")])
    return out


def rejections(df: DataFrame, key: str, widths: Mapping[str, int]) -> DataFrame:
    """Adds ``rule`` and ``column_name`` of the first broken rule (null when the row is fine)."""
    rule = F.when(F.col(key).isNull(), F.lit("not_null"))
    column = F.when(F.col(key).isNull(), F.lit(key))
    for name, width in widths.items():
        broken = F.char_length(F.col(name)) > F.lit(width)
        rule = rule.when(broken, F.lit("max_length"))
        column = column.when(broken, F.lit(name))
    return df.withColumn("rule", rule).withColumn("column_name", column)


def insert_by_columns(spark: SparkSession, table: str, rows: DataFrame, columns: Sequence[str]) -> None:
    """``INSERT INTO table (columns) SELECT ...`` from a frame."""
    view = f"__tabletree_insert_{abs(hash((table, id(rows))))}"
    rows.select(*columns).createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)
