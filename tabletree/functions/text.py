"""Text forms of values: category labels and cleaned case values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaned values that stand for "missing": empty, a question mark, "n/a".
MISSING_TOKENS = ("", "?", "n/a")

# Leading or trailing white space, including no-break and other Unicode spaces.
_EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def label_text(c: Column) -> Column:
    """A value as category text: doubles as ``1.0``/``1.75``, integers as digits.

    This is Spark's own string cast, the one MLlib's ``StringIndexer`` applies,
    so labels written here and codes learned by the indexer agree.
    """
    return c.cast("string")


def clean_category(c: Column) -> Column:
    """Trim surrounding white space (no-break space too) and lower-case.

    The results '', '?' and 'n/a' become null; inner text is kept, so the
    function is idempotent.
    """
    trimmed = F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))
    return F.when(trimmed.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(trimmed)
