"""Checks on the stored catalog: ISBN check digits, shared ISBNs and table integrity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio import schemas as S
from folio.functions.exprs import collated, names
from folio.sources.catalog_io import Catalog


def _digit(v: Column, i: Column) -> Column:
    ch = F.substring(v, i + 1, 1)
    return F.when(ch == "X", F.lit(10)).otherwise(ch.cast("int"))


def _weighted_sum(v: Column, n: int, weight) -> Column:
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(n - 1)), F.lit(0), lambda acc, i: acc + _digit(v, i) * weight(i)
    )


def isbn13_valid(v: Column) -> Column:
    """13 ASCII digits whose 1,3,1,3,... weighted sum is divisible by 10."""
    ok = F.regexp_like(v, F.lit(r"\A[0-9]{13}\z"))
    s = _weighted_sum(v, 13, lambda i: F.when(i % 2 == 0, F.lit(1)).otherwise(F.lit(3)))
    return F.coalesce(ok & (s % 10 == 0), F.lit(False))


def isbn10_valid(v: Column) -> Column:
    """9 ASCII digits and a digit or 'X' whose 10,9,...,1 weighted sum is divisible by 11."""
    ok = F.regexp_like(v, F.lit(r"\A[0-9]{9}[0-9X]\z"))
    s = _weighted_sum(v, 10, lambda i: 10 - i)
    return F.coalesce(ok & (s % 11 == 0), F.lit(False))


def isbn_check(cat: Catalog) -> DataFrame:
    """Every stored ISBN-10 and ISBN-13 with whether its check digit is right."""
    t, v = F.col("identifier_type"), F.col("identifier_value")
    return cat.industry_identifiers.where(t.isin("ISBN_10", "ISBN_13")).select(
        "identifier_id", "book_id", "identifier_type", "identifier_value",
        F.when(t == "ISBN_13", isbn13_valid(v)).otherwise(isbn10_valid(v)).alias("valid"),
    )


def isbn_conflicts(cat: Catalog) -> DataFrame:
    """ISBN values that more than one distinct book claims, with those books."""
    isbn = cat.industry_identifiers.where(
        F.col("identifier_type").isin("ISBN_10", "ISBN_13") & F.col("identifier_value").isNotNull()
    ).select("identifier_type", "identifier_value", "book_id").distinct()
    return (
        isbn.groupBy("identifier_type", "identifier_value")
        .agg(F.count(F.lit(1)).alias("book_count"), names("book_id").alias("book_ids"))
        .where(F.col("book_count") > 1)
    )


ISBN_CONFLICTS_SQL = """
SELECT identifier_type, identifier_value, COUNT(DISTINCT book_id) AS book_count,
       string_agg(DISTINCT book_id, ',' ORDER BY book_id) AS book_ids
FROM industry_identifiers
WHERE identifier_type IN ('ISBN_10', 'ISBN_13') AND identifier_value IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT book_id) > 1
"""

ISBN_CHECK_SQL = """
SELECT identifier_id, book_id, identifier_type, identifier_value,
  CASE WHEN identifier_type = 'ISBN_13' THEN
         COALESCE(regexp_full_match(identifier_value, '[0-9]{13}')
           AND (SELECT SUM(TRY_CAST(substr(identifier_value, i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)
                FROM range(1, 14) r(i)) % 10 = 0, false)
       ELSE
         COALESCE(regexp_full_match(identifier_value, '[0-9]{9}[0-9X]')
           AND (SELECT SUM(CASE WHEN substr(identifier_value, i, 1) = 'X' THEN 10
                                ELSE TRY_CAST(substr(identifier_value, i, 1) AS INTEGER) END * (11 - i))
                FROM range(1, 11) r(i)) % 11 = 0, false)
  END AS valid
FROM industry_identifiers WHERE identifier_type IN ('ISBN_10', 'ISBN_13')
"""


def _violations(df: DataFrame, table: str, rule: str, ref: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), ref.cast("string").alias("ref"))


def check_catalog(cat: Catalog) -> DataFrame:
    """Every violated key, name, reference and range rule of the catalog, one row per finding."""
    out: list[DataFrame] = []
    keys = {
        "books": "book_id", "publishers": "publisher_id", "authors": "author_id",
        "categories": "category_id", "industry_identifiers": "identifier_id",
    }
    tables = cat.tables()
    for table, key in keys.items():
        dup = tables[table].groupBy(key).count().where("count > 1")
        out.append(_violations(dup, table, "duplicate_key", F.col(key)))
    for table, key in (("book_authors", "author_id"), ("book_categories", "category_id")):
        dup = tables[table].groupBy("book_id", key).count().where("count > 1")
        out.append(_violations(dup, table, "duplicate_link", F.concat_ws("/", "book_id", F.col(key).cast("string"))))
    for table, key, name in (
        ("publishers", "publisher_id", "publisher_name"),
        ("authors", "author_id", "author_name"),
        ("categories", "category_id", "category_name"),
    ):
        df = tables[table]
        first = df.groupBy(collated(name).alias("_k")).agg(F.min(key).alias("_first"))
        dup = df.join(first, collated(df[name]) == first["_k"]).where(F.col(key) > F.col("_first"))
        out.append(_violations(dup, table, "duplicate_name", F.col(key)))
        out.append(_violations(df.where(F.length(name) > S.MAX_NAME), table, "long_name", F.col(key)))
    books = cat.books
    dangling_pub = books.where(F.col("publisher_id").isNotNull()).join(
        cat.publishers.select("publisher_id"), "publisher_id", "left_anti")
    out.append(_violations(dangling_pub, "books", "dangling_publisher", F.col("book_id")))
    ids = books.select("book_id")
    for table in ("book_authors", "book_categories", "industry_identifiers"):
        orphan = tables[table].join(ids, "book_id", "left_anti")
        out.append(_violations(orphan, table, "dangling_book", F.col("book_id")))
    for table, key, dim in (("book_authors", "author_id", cat.authors), ("book_categories", "category_id", cat.categories)):
        orphan = tables[table].join(dim.select(key), key, "left_anti")
        out.append(_violations(orphan, table, f"dangling_{key.split('_')[0]}",
                               F.concat_ws("/", "book_id", F.col(key).cast("string"))))
    y, r = F.col("publication_year"), F.col("averageRating")
    out.append(_violations(books.where(~y.between(S.YEAR_MIN, S.YEAR_MAX)), "books", "bad_year", F.col("book_id")))
    out.append(_violations(books.where(~r.between(1, 5)), "books", "bad_rating", F.col("book_id")))
    return reduce(DataFrame.unionByName, out).distinct()


CHECK_CATALOG_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'books' AS table_name, 'duplicate_key' AS rule, book_id AS ref FROM books GROUP BY book_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'publishers', 'duplicate_key', CAST(publisher_id AS VARCHAR) FROM publishers GROUP BY publisher_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'authors', 'duplicate_key', CAST(author_id AS VARCHAR) FROM authors GROUP BY author_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'categories', 'duplicate_key', CAST(category_id AS VARCHAR) FROM categories GROUP BY category_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'industry_identifiers', 'duplicate_key', CAST(identifier_id AS VARCHAR) FROM industry_identifiers GROUP BY identifier_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'book_authors', 'duplicate_link', book_id || '/' || CAST(author_id AS VARCHAR) FROM book_authors GROUP BY book_id, author_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'book_categories', 'duplicate_link', book_id || '/' || CAST(category_id AS VARCHAR) FROM book_categories GROUP BY book_id, category_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'publishers', 'duplicate_name', CAST(a.publisher_id AS VARCHAR) FROM publishers a JOIN publishers b
    ON lower(strip_accents(a.publisher_name)) = lower(strip_accents(b.publisher_name)) AND b.publisher_id < a.publisher_id
  UNION ALL SELECT 'authors', 'duplicate_name', CAST(a.author_id AS VARCHAR) FROM authors a JOIN authors b
    ON lower(strip_accents(a.author_name)) = lower(strip_accents(b.author_name)) AND b.author_id < a.author_id
  UNION ALL SELECT 'categories', 'duplicate_name', CAST(a.category_id AS VARCHAR) FROM categories a JOIN categories b
    ON lower(strip_accents(a.category_name)) = lower(strip_accents(b.category_name)) AND b.category_id < a.category_id
  UNION ALL SELECT 'publishers', 'long_name', CAST(publisher_id AS VARCHAR) FROM publishers WHERE length(publisher_name) > 255
  UNION ALL SELECT 'authors', 'long_name', CAST(author_id AS VARCHAR) FROM authors WHERE length(author_name) > 255
  UNION ALL SELECT 'categories', 'long_name', CAST(category_id AS VARCHAR) FROM categories WHERE length(category_name) > 255
  UNION ALL SELECT 'books', 'dangling_publisher', book_id FROM books
    WHERE publisher_id IS NOT NULL AND publisher_id NOT IN (SELECT publisher_id FROM publishers)
  UNION ALL SELECT 'book_authors', 'dangling_book', book_id FROM book_authors WHERE book_id NOT IN (SELECT book_id FROM books)
  UNION ALL SELECT 'book_categories', 'dangling_book', book_id FROM book_categories WHERE book_id NOT IN (SELECT book_id FROM books)
  UNION ALL SELECT 'industry_identifiers', 'dangling_book', book_id FROM industry_identifiers WHERE book_id NOT IN (SELECT book_id FROM books)
  UNION ALL SELECT 'book_authors', 'dangling_author', book_id || '/' || CAST(author_id AS VARCHAR) FROM book_authors
    WHERE author_id NOT IN (SELECT author_id FROM authors)
  UNION ALL SELECT 'book_categories', 'dangling_category', book_id || '/' || CAST(category_id AS VARCHAR) FROM book_categories
    WHERE category_id NOT IN (SELECT category_id FROM categories)
  UNION ALL SELECT 'books', 'bad_year', book_id FROM books WHERE publication_year NOT BETWEEN 1800 AND 2024
  UNION ALL SELECT 'books', 'bad_rating', book_id FROM books WHERE averageRating NOT BETWEEN 1 AND 5
)
"""
