"""Browsing and searching the stored catalog.

User text always enters a plan as a literal (or as a column, for batch
search), never spliced into SQL text, and every filter runs on the executors
next to the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.sources.catalog_io import Catalog

LISTING_COLUMNS = [
    "book_title", "book_authors", "categories", "publication_year", "averageRating",
    "ratingsCount", "isEbook", "amount_retailPrice", "currencyCode_retailPrice",
]

# Label the browse page shows for a book without a year.
MISSING_YEAR_LABEL = "N/A"


def list_books(cat: Catalog) -> DataFrame:
    """Every stored book with the columns the browse page shows."""
    return cat.books.select(*LISTING_COLUMNS)


LIST_BOOKS_SQL = f"SELECT {', '.join(LISTING_COLUMNS)} FROM books"


def count_books(cat: Catalog) -> DataFrame:
    """One row: the number of stored books (0 for an empty table)."""
    return cat.books.agg(F.count(F.lit(1)).alias("total_books"))


COUNT_BOOKS_SQL = "SELECT COUNT(*) AS total_books FROM books"


def label_years(listing: DataFrame) -> DataFrame:
    """The listing with the year as text, and missing years labelled."""
    year = F.coalesce(F.col("publication_year").cast("string"), F.lit(MISSING_YEAR_LABEL))
    return listing.withColumn("publication_year", year)


LABEL_YEARS_SQL = (
    "SELECT book_title, book_authors, categories, "
    "COALESCE(CAST(publication_year AS VARCHAR), 'N/A') AS publication_year, averageRating, "
    "ratingsCount, isEbook, amount_retailPrice, currencyCode_retailPrice FROM books"
)


def regex_matches(text: Column, pattern: Column) -> Column:
    """Case-insensitive, Unicode-folding regular-expression search (Java syntax)."""
    return F.regexp_like(text, F.concat(F.lit("(?iu)"), pattern))


def search_title_or_author(listing: DataFrame, pattern: str = "") -> DataFrame:
    """Rows whose title or author list contains a match of ``pattern``.

    An empty pattern keeps every row, a NULL column never matches, and an
    invalid pattern raises an error when the query runs.
    """
    if pattern == "":
        return listing
    p = F.lit(pattern)
    hit = regex_matches(F.col("book_title"), p) | regex_matches(F.col("book_authors"), p)
    return listing.where(F.coalesce(hit, F.lit(False)))


def like_contains_pattern(keyword: Column) -> Column:
    """LIKE pattern matching ``keyword`` anywhere, lower-cased.

    ``%`` and ``_`` stay wildcards and a backslash escapes the next character;
    a lone trailing backslash is taken literally.
    """
    kw = F.regexp_replace(F.lower(keyword), r"(?s)(\\[\\%_])|\\(.)", "$1$2")
    kw = F.regexp_replace(kw, r"(?<!\\)((?:\\\\)*)\\$", "$1\\\\\\\\")
    return F.concat(F.lit("%"), kw, F.lit("%"))


def title_like(keyword: Column) -> Column:
    return F.like(F.lower(F.col("book_title")), like_contains_pattern(keyword))


def search_titles(cat: Catalog, keyword: str = "python") -> DataFrame:
    """Keyword search on titles with LIKE wildcards, best-rated first, unrated last."""
    return (
        cat.books.where(title_like(F.lit(keyword)))
        .orderBy(F.col("averageRating").desc_nulls_last())
        .select("book_title", "book_authors", "publication_year", "averageRating")
    )


SEARCH_TITLES_SQL = """
SELECT book_title, book_authors, publication_year, averageRating FROM books
WHERE lower(book_title) LIKE '%python%'
ORDER BY averageRating DESC NULLS LAST
"""


def escape_like(text: str) -> str:
    """Escape a literal text for use inside a LIKE pattern."""
    return re.sub(r"([\\%_])", r"\\\1", text)
