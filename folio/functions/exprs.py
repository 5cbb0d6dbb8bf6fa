"""Column expressions shared by the catalog jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation under which catalog names are the same: Unicode root collation,
# case and accents ignored, trailing spaces and other characters significant.
NAME_COLLATION = "UNICODE_CI_AI"

EBOOK_LABEL = "eBook"
PHYSICAL_LABEL = "Physical Book"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def book_type(is_ebook: str | Column = "isEbook") -> Column:
    """Format label of a book."""
    return F.when(col_(is_ebook), F.lit(EBOOK_LABEL)).otherwise(F.lit(PHYSICAL_LABEL))


def mean_r(c: str | Column, digits: int, scale: int = 2) -> Column:
    """Exact mean of a decimal or integer column, rounded half away from zero.

    The sum is kept as an exact decimal with ``scale`` fraction digits and
    divided by the count with at least 16 fraction digits, so the final
    rounding is exact for any realistic row count. Returns NULL for no rows.
    """
    x = col_(c).cast(f"decimal({12 + scale},{scale})")
    n = F.count(col_(c)).cast("decimal(20,0)")
    return F.round(F.try_divide(F.sum(x), n), digits)


def ratio_r(num: Column, den: Column, digits: int) -> Column:
    """Exact ratio num / den of two integer columns, rounded half away from zero."""
    return F.round(F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)")), digits)


def pct_r(part: Column, whole: Column, digits: int) -> Column:
    """Exact percentage 100 * part / whole, rounded half away from zero."""
    return ratio_r(part * F.lit(100), whole, digits)


def names(c: str | Column, distinct: bool = False) -> Column:
    """Deterministic string aggregate: values sorted in code point order, joined by ','."""
    agg = F.collect_set(col_(c)) if distinct else F.collect_list(col_(c))
    return F.array_join(F.array_sort(agg), ",")


def collated(c: str | Column) -> Column:
    """Name under the catalog's name collation, for grouping and lookups."""
    return F.collate(col_(c), NAME_COLLATION)


def words(c: str | Column) -> Column:
    """Words of a text: maximal runs of Unicode letters and digits, lower-cased.

    NULL text gives an empty array.
    """
    return F.coalesce(
        F.transform(F.regexp_extract_all(col_(c), F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower),
        F.array().cast("array<string>"),
    )


def keyword_of(text: str | Column) -> Column:
    """Normalized keyword of a logged search: trimmed, lower-cased; empty becomes NULL."""
    k = F.lower(F.regexp_replace(col_(text), r"(?U)^\s+|\s+$", ""))
    return F.when(k != "", k)
