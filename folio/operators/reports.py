"""Distribution and trend reports over the stored catalog.

Prices are never mixed across currencies. Approximate reports use Spark's
mergeable sketches (quantile summaries, HyperLogLog++), so each group's
memory is bounded no matter how many books it holds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.exprs import mean_r, pct_r
from folio.sources.catalog_io import Catalog


def publisher_trends(cat: Catalog) -> DataFrame:
    """Books per publisher and year, with the previous year's count and the change.

    Counts are aggregated first; the previous year comes from an equi-join of
    the aggregate with itself shifted by one year.
    """
    per = (
        cat.books.where(F.col("publication_year").isNotNull() & F.col("publisher_id").isNotNull())
        .groupBy("publisher_id", "publication_year")
        .agg(F.count(F.lit(1)).alias("book_count"))
    )
    prev = per.select(
        "publisher_id", (F.col("publication_year") + 1).alias("publication_year"),
        F.col("book_count").alias("prev_count"),
    )
    joined = per.join(prev, ["publisher_id", "publication_year"], "left").join(cat.publishers, "publisher_id")
    prev_count = F.coalesce(F.col("prev_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "publisher_name", "publication_year", "book_count", prev_count.alias("prev_count"),
        (F.col("book_count") - prev_count).alias("change"),
    )


PUBLISHER_TRENDS_SQL = """
WITH per AS (
  SELECT publisher_id, publication_year, COUNT(*) AS book_count FROM books
  WHERE publication_year IS NOT NULL AND publisher_id IS NOT NULL GROUP BY 1, 2
)
SELECT p.publisher_name, a.publication_year, a.book_count,
       COALESCE(b.book_count, 0) AS prev_count, a.book_count - COALESCE(b.book_count, 0) AS change
FROM per a JOIN publishers p ON a.publisher_id = p.publisher_id
LEFT JOIN per b ON a.publisher_id = b.publisher_id AND b.publication_year = a.publication_year - 1
"""


def price_histogram(cat: Catalog, width: float | int | str = 10) -> DataFrame:
    """Books per currency in retail-price buckets of a fixed width; an edge opens its bucket."""
    w = F.lit(Decimal(str(width)))
    amt = F.col("amount_retailPrice")
    start = (F.floor(amt / w) * w).cast("decimal(12,2)")
    return (
        cat.books.where(amt.isNotNull() & F.col("currencyCode_retailPrice").isNotNull())
        .groupBy(F.col("currencyCode_retailPrice").alias("currency"), start.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("book_count"))
    )


PRICE_HISTOGRAM_SQL = """
SELECT currencyCode_retailPrice AS currency,
       CAST(FLOOR(amount_retailPrice / 10) * 10 AS DECIMAL(12,2)) AS bucket_start, COUNT(*) AS book_count
FROM books WHERE amount_retailPrice IS NOT NULL AND currencyCode_retailPrice IS NOT NULL
GROUP BY 1, 2
"""


def page_histogram(cat: Catalog, width: int = 100) -> DataFrame:
    """Books per page-count bucket of a fixed width; zero pages is in bucket 0."""
    p = F.col("pageCount").cast("bigint")
    start = (F.floor(p / F.lit(width)) * width).cast("int")
    return (
        cat.books.where(F.col("pageCount").isNotNull())
        .groupBy(start.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("book_count"))
    )


PAGE_HISTOGRAM_SQL = """
SELECT CAST(FLOOR(pageCount / 100) * 100 AS INTEGER) AS bucket_start, COUNT(*) AS book_count
FROM books WHERE pageCount IS NOT NULL GROUP BY 1
"""


def price_by_category(cat: Catalog) -> DataFrame:
    """Mean retail price per category and currency; a book counts once in each of its categories."""
    priced = cat.books.where(
        F.col("amount_retailPrice").isNotNull() & F.col("currencyCode_retailPrice").isNotNull()
    ).select("book_id", "amount_retailPrice", "currencyCode_retailPrice")
    per = (
        cat.book_categories.join(priced, "book_id")
        .dropDuplicates(["book_id", "category_id"])
        .groupBy("category_id", F.col("currencyCode_retailPrice").alias("currency"))
        .agg(
            mean_r("amount_retailPrice", 2).cast("decimal(12,2)").alias("avg_price"),
            F.count(F.lit(1)).alias("book_count"),
        )
    )
    return per.join(F.broadcast(cat.categories), "category_id").select(
        "category_name", "currency", "avg_price", "book_count"
    )


PRICE_BY_CATEGORY_SQL = """
SELECT c.category_name, b.currencyCode_retailPrice AS currency,
       CAST(((2 * SUM(CAST(b.amount_retailPrice * 100 AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*))) * 0.01
            AS DECIMAL(12,2)) AS avg_price,
       COUNT(*) AS book_count
FROM books b JOIN (SELECT DISTINCT book_id, category_id FROM book_categories) bc ON b.book_id = bc.book_id
     JOIN categories c ON bc.category_id = c.category_id
WHERE b.amount_retailPrice IS NOT NULL AND b.currencyCode_retailPrice IS NOT NULL
GROUP BY c.category_id, c.category_name, b.currencyCode_retailPrice
"""


def language_share(cat: Catalog) -> DataFrame:
    """Books per language (NULL is one group) and their exact share of all books."""
    per = cat.books.groupBy("language").agg(F.count(F.lit(1)).alias("book_count"))
    total = F.sum("book_count").over(Window.partitionBy())
    return per.select(
        "language", "book_count", pct_r(F.col("book_count"), total, 2).cast("decimal(5,2)").alias("percentage")
    )


LANGUAGE_SHARE_SQL = """
SELECT language, COUNT(*) AS book_count,
       CAST(((2 * 10000 * COUNT(*) + (SELECT COUNT(*) FROM books))
             // (2 * (SELECT COUNT(*) FROM books))) * 0.01 AS DECIMAL(5,2)) AS percentage
FROM books GROUP BY language
"""


def price_percentiles(cat: Catalog, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of retail prices per currency.

    ``percentile_approx`` keeps a bounded, mergeable summary per currency; its
    rank error is about n / accuracy, and every value it returns is a price
    that occurs.
    """
    amt = F.col("amount_retailPrice")
    q = F.percentile_approx(amt, [0.5, 0.9, 0.99], accuracy)
    return (
        cat.books.where(amt.isNotNull() & F.col("currencyCode_retailPrice").isNotNull())
        .groupBy(F.col("currencyCode_retailPrice").alias("currency"))
        .agg(F.count(F.lit(1)).alias("book_count"), q.alias("q"))
        .select(
            "currency", "book_count",
            F.col("q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("q")[1].cast("decimal(10,2)").alias("p90"),
            F.col("q")[2].cast("decimal(10,2)").alias("p99"),
        )
    )


def approx_category_authors(cat: Catalog, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per category, from a HyperLogLog++ sketch per category."""
    links = cat.book_categories.join(cat.book_authors, "book_id")
    per = links.groupBy("category_id").agg(
        F.approx_count_distinct("author_id", rsd).alias("authors_estimate")
    )
    return per.where(F.col("authors_estimate") > 0).join(F.broadcast(cat.categories), "category_id").select(
        "category_name", F.col("authors_estimate").cast("bigint")
    )
