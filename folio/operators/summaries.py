"""Headline numbers reduced from analysis results.

Each summary is a Spark aggregate over a query's result, after that query's
limit, not over the catalog. An empty result gives no row. "The row with the
highest X" is an arg-min over an ordering struct, so ties resolve by the
stated secondary keys and never by row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.exprs import mean_r, pct_r

N = "_n"


def _one_row(df: DataFrame, *aggs: Column) -> DataFrame:
    out = df.agg(F.count(F.lit(1)).alias(N), *aggs)
    return out.where(F.col(N) > 0).drop(N)


def priciest_books_summary(q: DataFrame) -> DataFrame:
    """Top price, its title (smallest title on ties) and the mean of the listed prices."""
    amt = F.col("amount_retailPrice")
    return _one_row(
        q,
        F.max(amt).alias("max_price"),
        F.min_by("book_title", F.struct((-amt).alias("a"), F.col("book_title").alias("t"))).alias("top_title"),
        mean_r(amt, 2).cast("decimal(12,2)").alias("mean_price"),
    )


PRICIEST_BOOKS_SUMMARY_SQL = """
WITH q AS (
  SELECT book_title, amount_retailPrice FROM books WHERE amount_retailPrice IS NOT NULL
  ORDER BY amount_retailPrice DESC, book_id LIMIT 5
)
SELECT MAX(amount_retailPrice) AS max_price,
       arg_min(book_title, (-amount_retailPrice, book_title)) AS top_title,
       CAST(((2 * SUM(CAST(amount_retailPrice * 100 AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*))) * 0.01
            AS DECIMAL(12,2)) AS mean_price
FROM q HAVING COUNT(*) > 0
"""


def largest_publishers_summary(q: DataFrame) -> DataFrame:
    """Leader, its count, the mean count of the rows shown, and how many rows."""
    n = F.col("book_count")
    return _one_row(
        q,
        F.min_by("publisher_name", F.struct((-n).alias("c"), F.col("publisher_name").alias("p"))).alias("top_publisher"),
        F.max(n).alias("top_count"),
        mean_r(n, 1, scale=0).cast("decimal(12,1)").alias("mean_count"),
        F.count(F.lit(1)).alias("n_publishers"),
    )


def best_rated_publishers_summary(q: DataFrame) -> DataFrame:
    """Leader, its rating, the unweighted mean of the ratings shown and their rated books."""
    r = F.col("avg_rating")
    return _one_row(
        q,
        F.min_by("publisher_name", F.struct((-r).alias("r"), F.col("publisher_name").alias("p"))).alias("top_publisher"),
        F.max(r).alias("top_rating"),
        mean_r(r, 2).cast("decimal(5,2)").alias("mean_rating"),
        F.sum("book_count").alias("n_books"),
    )


def _rated_summary_sql(having: str, tail: str) -> str:
    return f"""
WITH q AS (
  SELECT p.publisher_name,
         CAST(((2 * SUM(CAST(b.averageRating * 100 AS BIGINT)) + COUNT(*)) // (2 * COUNT(*))) * 0.01
              AS DECIMAL(5,2)) AS avg_rating,
         COUNT(*) AS book_count
  FROM books b JOIN publishers p ON b.publisher_id = p.publisher_id
  WHERE b.averageRating IS NOT NULL
  GROUP BY p.publisher_id, p.publisher_name HAVING COUNT(*) {having}
  ORDER BY avg_rating DESC, p.publisher_name LIMIT 1
)
SELECT arg_min(publisher_name, (-avg_rating, publisher_name)) AS top_publisher,
       MAX(avg_rating) AS top_rating, {tail}
FROM q HAVING COUNT(*) > 0
"""


BEST_RATED_PUBLISHERS_SUMMARY_SQL = _rated_summary_sql(
    ">= 2",
    "CAST(((2 * SUM(CAST(avg_rating * 100 AS BIGINT)) + COUNT(*)) // (2 * COUNT(*))) * 0.01 AS DECIMAL(5,2))"
    " AS mean_rating, CAST(SUM(book_count) AS BIGINT) AS n_books",
)


def best_rated_large_publishers_summary(q: DataFrame) -> DataFrame:
    """Leader, its rating, the rated books behind the rows, and how many rows."""
    r = F.col("avg_rating")
    return _one_row(
        q,
        F.min_by("publisher_name", F.struct((-r).alias("r"), F.col("publisher_name").alias("p"))).alias("top_publisher"),
        F.max(r).alias("top_rating"),
        F.sum("book_count").alias("n_books"),
        F.count(F.lit(1)).alias("n_publishers"),
    )


BEST_RATED_LARGE_PUBLISHERS_SUMMARY_SQL = _rated_summary_sql(
    "> 10", "CAST(SUM(book_count) AS BIGINT) AS n_books, COUNT(*) AS n_publishers"
)


def long_recent_books_summary(q: DataFrame) -> DataFrame:
    """Truncated mean pages, count, most pages, and the title with most pages.

    Ties on pages go to the earliest year, then the smallest title.
    """
    p = F.col("pageCount")
    order = F.struct((-p).alias("p"), F.col("publication_year").alias("y"), F.col("book_title").alias("t"))
    return _one_row(
        q,
        F.floor(F.try_divide(F.sum(p.cast("decimal(20,0)")), F.count(p))).cast("bigint").alias("mean_pages"),
        F.count(F.lit(1)).alias("n_books"),
        F.max(p).alias("max_pages"),
        F.min_by("book_title", order).alias("longest_title"),
    )


LONG_RECENT_BOOKS_SUMMARY_SQL = """
WITH q AS (SELECT book_title, publication_year, pageCount FROM books
           WHERE publication_year > 2010 AND pageCount >= 500)
SELECT CAST(SUM(pageCount) // COUNT(*) AS BIGINT) AS mean_pages, COUNT(*) AS n_books,
       MAX(pageCount) AS max_pages,
       arg_min(book_title, (-pageCount, publication_year, book_title)) AS longest_title
FROM q HAVING COUNT(*) > 0
"""


def deep_discounts_summary(q: DataFrame) -> DataFrame:
    """Largest and mean of the rounded discounts, top title, count and mean saving."""
    d = F.col("discount_percentage")
    return _one_row(
        q,
        F.round(F.max(d), 1).cast("decimal(5,1)").alias("max_discount"),
        F.min_by("book_title", F.struct((-d).alias("d"), F.col("book_title").alias("t"))).alias("top_title"),
        mean_r(d, 1).cast("decimal(5,1)").alias("mean_discount"),
        F.count(F.lit(1)).alias("n_books"),
        mean_r(F.col("amount_listPrice") - F.col("amount_retailPrice"), 2).cast("decimal(12,2)").alias("mean_saving"),
    )


DEEP_DISCOUNTS_SUMMARY_SQL = """
WITH q AS (
  SELECT book_title, amount_listPrice, amount_retailPrice,
         ((2 * CAST((amount_listPrice - amount_retailPrice) * 1000000 AS HUGEINT)
           + CAST(amount_listPrice * 100 AS HUGEINT))
          // (2 * CAST(amount_listPrice * 100 AS HUGEINT))) AS d100
  FROM books
  WHERE amount_listPrice IS NOT NULL AND amount_retailPrice IS NOT NULL
    AND amount_listPrice > amount_retailPrice
    AND (amount_listPrice - amount_retailPrice) * 100 > 20 * amount_listPrice
)
SELECT CAST(((MAX(d100) + 5) // 10) * 0.1 AS DECIMAL(5,1)) AS max_discount,
       arg_min(book_title, (-d100, book_title)) AS top_title,
       CAST(((2 * SUM(d100) + 10 * COUNT(*)) // (20 * COUNT(*))) * 0.1 AS DECIMAL(5,1)) AS mean_discount,
       COUNT(*) AS n_books,
       CAST(((2 * SUM(CAST((amount_listPrice - amount_retailPrice) * 100 AS HUGEINT)) + COUNT(*))
             // (2 * COUNT(*))) * 0.01 AS DECIMAL(12,2)) AS mean_saving
FROM q HAVING COUNT(*) > 0
"""


def many_author_books_summary(q: DataFrame) -> DataFrame:
    return _one_row(q, F.count(F.lit(1)).alias("n_books"), F.max("author_count").alias("max_authors"))


MANY_AUTHOR_BOOKS_SUMMARY_SQL = """
WITH q AS (
  SELECT b.book_id, COUNT(DISTINCT a.author_id) AS author_count
  FROM (SELECT DISTINCT book_id, author_id FROM book_authors) ba JOIN books b ON ba.book_id = b.book_id JOIN authors a ON ba.author_id = a.author_id
  GROUP BY b.book_id HAVING COUNT(DISTINCT a.author_id) > 3
)
SELECT COUNT(*) AS n_books, MAX(author_count) AS max_authors FROM q HAVING COUNT(*) > 0
"""


def _count_and_mean_rating(q: DataFrame) -> DataFrame:
    return _one_row(
        q,
        F.count(F.lit(1)).alias("n_books"),
        mean_r("averageRating", 2).cast("decimal(5,2)").alias("mean_rating"),
    )


def widely_rated_books_summary(q: DataFrame) -> DataFrame:
    """How many widely rated books, and their mean rating (NULL when none is rated)."""
    return _count_and_mean_rating(q)


_MEAN_RATING_SQL = (
    "CAST(((2 * SUM(CAST(averageRating * 100 AS BIGINT)) + COUNT(averageRating))"
    " // (2 * COUNT(averageRating))) * 0.01 AS DECIMAL(5,2)) AS mean_rating"
)

WIDELY_RATED_BOOKS_SUMMARY_SQL = f"""
WITH q AS (
  SELECT averageRating FROM books
  WHERE CAST(ratingsCount AS HUGEINT) * (SELECT COUNT(*) FROM books) > (SELECT SUM(ratingsCount) FROM books)
)
SELECT COUNT(*) AS n_books, {_MEAN_RATING_SQL} FROM q HAVING COUNT(*) > 0
"""


def search_titles_summary(q: DataFrame) -> DataFrame:
    """Hit count of a keyword search and the mean rating of its rated hits."""
    return _count_and_mean_rating(q)


SEARCH_TITLES_SUMMARY_SQL = f"""
WITH q AS (SELECT averageRating FROM books WHERE lower(book_title) LIKE '%python%')
SELECT COUNT(*) AS n_books, {_MEAN_RATING_SQL} FROM q HAVING COUNT(*) > 0
"""


def busy_author_years_summary(q: DataFrame) -> DataFrame:
    return _one_row(q, F.count(F.lit(1)).alias("n_author_years"), F.max("books_in_year").alias("max_books"))


BUSY_AUTHOR_YEARS_SUMMARY_SQL = """
WITH q AS (
  SELECT a.author_name, b.publication_year, COUNT(*) AS books_in_year
  FROM (SELECT DISTINCT book_id, author_id FROM book_authors) ba JOIN books b ON ba.book_id = b.book_id JOIN authors a ON ba.author_id = a.author_id
  GROUP BY a.author_name, b.publication_year HAVING COUNT(*) > 1
)
SELECT COUNT(*) AS n_author_years, MAX(books_in_year) AS max_books FROM q HAVING COUNT(*) > 0
"""


def author_streaks_summary(q: DataFrame) -> DataFrame:
    return _one_row(
        q, F.count(F.lit(1)).alias("n_authors"), F.max("consecutive_years").alias("max_consecutive_years")
    )


def multi_publisher_author_years_summary(q: DataFrame) -> DataFrame:
    """Number of author-year rows (not distinct authors) and the most publishers in one year."""
    return _one_row(
        q, F.count(F.lit(1)).alias("n_author_years"), F.max("publisher_count").alias("max_publishers")
    )


MULTI_PUBLISHER_AUTHOR_YEARS_SUMMARY_SQL = """
WITH q AS (
  SELECT a.author_name, b.publication_year, COUNT(DISTINCT p.publisher_id) AS publisher_count
  FROM (SELECT DISTINCT book_id, author_id FROM book_authors) ba JOIN books b ON ba.book_id = b.book_id
       JOIN authors a ON ba.author_id = a.author_id
       JOIN publishers p ON b.publisher_id = p.publisher_id
  GROUP BY a.author_name, b.publication_year HAVING COUNT(DISTINCT p.publisher_id) > 1
)
SELECT COUNT(*) AS n_author_years, MAX(publisher_count) AS max_publishers FROM q HAVING COUNT(*) > 0
"""


def rating_outliers_summary(q: DataFrame) -> DataFrame:
    """The most extreme outlier (ties by lower rating), the count and the mean |z|."""
    z, r = F.col("z_score"), F.col("averageRating")
    extreme = F.min_by(F.struct(r.alias("r"), z.alias("z")), F.struct((-F.abs(z)).alias("a"), r.alias("r")))
    return _one_row(
        q.select(r, z),
        extreme["r"].alias("extreme_rating"),
        extreme["z"].alias("extreme_z"),
        F.count(F.lit(1)).alias("n_outliers"),
        mean_r(F.abs(z), 2).cast("decimal(10,2)").alias("mean_abs_z"),
    )


def pages_by_format_share(q: DataFrame) -> DataFrame:
    """Each format's share of the books with a page count, to 1 place."""
    total = F.sum("book_count").over(Window.partitionBy())
    return q.select(
        "book_type", "book_count", pct_r(F.col("book_count"), total, 1).cast("decimal(4,1)").alias("share_pct")
    )


PAGES_BY_FORMAT_SHARE_SQL = """
WITH q AS (
  SELECT CASE WHEN isEbook THEN 'eBook' ELSE 'Physical Book' END AS book_type, COUNT(*) AS book_count
  FROM books WHERE pageCount IS NOT NULL GROUP BY 1
)
SELECT book_type, book_count,
       CAST(((2 * 1000 * book_count + (SELECT SUM(book_count) FROM q)) // (2 * (SELECT SUM(book_count) FROM q)))
            * 0.1 AS DECIMAL(4,1)) AS share_pct
FROM q
"""


AUTHOR_STREAKS_SUMMARY_SQL = """
WITH ay AS (
  SELECT DISTINCT ba.author_id, b.publication_year AS y
  FROM book_authors ba JOIN books b ON ba.book_id = b.book_id
  WHERE b.publication_year IS NOT NULL
),
q AS (
  SELECT a.author_id, COUNT(*) AS consecutive_years
  FROM ay JOIN authors a ON ay.author_id = a.author_id
  WHERE EXISTS (SELECT 1 FROM ay p WHERE p.author_id = ay.author_id AND p.y = ay.y - 1)
    AND EXISTS (SELECT 1 FROM ay n WHERE n.author_id = ay.author_id AND n.y = ay.y + 1)
  GROUP BY a.author_id HAVING COUNT(*) >= 3
)
SELECT COUNT(*) AS n_authors, MAX(consecutive_years) AS max_consecutive_years FROM q HAVING COUNT(*) > 0
"""

RATING_OUTLIERS_SUMMARY_SQL = """
WITH s AS (
  SELECT AVG(CAST(averageRating AS DOUBLE)) AS mu, STDDEV_POP(CAST(averageRating AS DOUBLE)) AS sd
  FROM books WHERE averageRating IS NOT NULL
),
q AS (
  SELECT b.averageRating,
         CAST(ROUND(CAST((CAST(b.averageRating AS DOUBLE) - s.mu) / s.sd AS DECIMAL(30,15)), 2) AS DECIMAL(10,2)) AS z
  FROM books b, s
  WHERE b.averageRating IS NOT NULL AND s.sd > 0 AND ABS(CAST(b.averageRating AS DOUBLE) - s.mu) > 2 * s.sd
)
SELECT arg_min(averageRating, (-ABS(z), averageRating)) AS extreme_rating,
       arg_min(z, (-ABS(z), averageRating)) AS extreme_z,
       COUNT(*) AS n_outliers,
       CAST(((2 * SUM(CAST(ABS(z) * 100 AS BIGINT)) + COUNT(*)) // (2 * COUNT(*))) * 0.01 AS DECIMAL(10,2)) AS mean_abs_z
FROM q HAVING COUNT(*) > 0
"""
