"""Small decision tables built by the tests."""

from __future__ import annotations

# Made up for the tests: parcels by size, area, weather, carrier and weekday,
# with how many came on time and how many late.
PARCEL_PATTERNS = [
    ("small", "city", "dry", "van", "week", 9, 0),
    ("small", "city", "rain", "bike", "week", 5, 2),
    ("small", "village", "snow", "van", "weekend", 1, 6),
    ("medium", "city", "dry", "bike", "weekend", 7, 1),
    ("medium", "village", "rain", "van", "week", 4, 4),
    ("medium", "village", "snow", "van", "week", 0, 3),
    ("large", "city", "dry", "van", "week", 6, 0),
    ("large", "village", "rain", "van", "weekend", 2, 5),
    ("large", "village", "dry", "van", "weekend", 3, 2),
]
N_PARCELS = sum(p[-2] + p[-1] for p in PARCEL_PATTERNS)


def parcel_rows() -> list[tuple]:
    """The rows as (id, A1, A2, A3, A4, A5, class), ids from 1."""
    rows = []
    for *values, on_time, late in PARCEL_PATTERNS:
        rows += [(*values, "on_time")] * on_time + [(*values, "late")] * late
    return [(i + 1, *r) for i, r in enumerate(rows)]


def parcels(spark):
    return spark.createDataFrame(parcel_rows(), "id long, A1 string, A2 string, A3 string, A4 string, A5 string, class string")


def class_sizes(spark, sizes: dict, key: str = "id", label: str = "class"):
    """Rows with labels of the given sizes and keys 0..n-1."""
    rows = []
    for c, n in sizes.items():
        rows += [c] * n
    return spark.createDataFrame([(i, c) for i, c in enumerate(rows)], f"{key} long, {label} string")
