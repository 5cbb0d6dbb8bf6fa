"""Jobs over a stored catalog: each reads the catalog at a path and runs one analysis.

Every job takes ``(spark, path, **params)`` and returns a lazy DataFrame; the
caller chooses the action (show, write, collect). Parameters default to the
values the dashboard uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio import schemas
from folio.operators import analyses as A
from folio.operators import browse as B
from folio.operators import classify as C
from folio.operators import corrections as COR
from folio.operators import graph as G
from folio.operators import integrity as I
from folio.operators import relations as REL
from folio.operators import reports as R
from folio.operators import search as S
from folio.operators import similarity as SIM
from folio.operators import summaries as M
from folio.sources import storage
from folio.sources.catalog_io import catalog_sql as run_catalog_sql
from folio.sources.catalog_io import read_catalog
from folio.sources.catalog_io import write_catalog as write_catalog_tables
from folio.sources.pages import read_topics

# Default statement for the SQL job: books per publication year.
BOOKS_PER_YEAR_SQL = (
    "SELECT publication_year, COUNT(*) AS book_count FROM books GROUP BY publication_year"
)


def format_share(spark: SparkSession, path: str) -> DataFrame:
    return A.format_share(read_catalog(spark, path))


def largest_publishers(spark: SparkSession, path: str, k: int = 1) -> DataFrame:
    return A.largest_publishers(read_catalog(spark, path), k)


def best_rated_publishers(spark: SparkSession, path: str, min_rated: int = 2, k: int = 1) -> DataFrame:
    return A.best_rated_publishers(read_catalog(spark, path), min_rated, k)


def priciest_books(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    return A.priciest_books(read_catalog(spark, path), k)


def long_recent_books(spark: SparkSession, path: str, after: int = 2010, min_pages: int = 500) -> DataFrame:
    return A.long_recent_books(read_catalog(spark, path), after, min_pages)


def deep_discounts(spark: SparkSession, path: str, over_pct: int = 20) -> DataFrame:
    return A.deep_discounts(read_catalog(spark, path), over_pct)


def pages_by_format(spark: SparkSession, path: str) -> DataFrame:
    return A.pages_by_format(read_catalog(spark, path))


def prolific_authors(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    return A.prolific_authors(read_catalog(spark, path), k)


def large_publishers(spark: SparkSession, path: str, over: int = 10) -> DataFrame:
    return A.large_publishers(read_catalog(spark, path), over)


def pages_by_category(spark: SparkSession, path: str) -> DataFrame:
    return A.pages_by_category(read_catalog(spark, path))


def many_author_books(spark: SparkSession, path: str, over: int = 3) -> DataFrame:
    return A.many_author_books(read_catalog(spark, path), over)


def widely_rated_books(spark: SparkSession, path: str) -> DataFrame:
    return A.widely_rated_books(read_catalog(spark, path))


def busy_author_years(spark: SparkSession, path: str, over: int = 1) -> DataFrame:
    return A.busy_author_years(read_catalog(spark, path), over)


def priciest_years(spark: SparkSession, path: str, k: int = 1) -> DataFrame:
    return A.priciest_years(read_catalog(spark, path), k)


def author_streaks(spark: SparkSession, path: str, min_interior: int = 3) -> DataFrame:
    return A.author_streaks(read_catalog(spark, path), min_interior)


def multi_publisher_author_years(spark: SparkSession, path: str, over: int = 1) -> DataFrame:
    return A.multi_publisher_author_years(read_catalog(spark, path), over)


def price_by_format(spark: SparkSession, path: str) -> DataFrame:
    return A.price_by_format(read_catalog(spark, path))


def rating_outliers(spark: SparkSession, path: str, sigmas: float = 2) -> DataFrame:
    return A.rating_outliers(read_catalog(spark, path), sigmas)


def best_rated_large_publishers(spark: SparkSession, path: str, over: int = 10, k: int = 1) -> DataFrame:
    return A.best_rated_large_publishers(read_catalog(spark, path), over, k)


# Browse and search.


def list_books(spark: SparkSession, path: str) -> DataFrame:
    return B.list_books(read_catalog(spark, path))


def count_books(spark: SparkSession, path: str) -> DataFrame:
    return B.count_books(read_catalog(spark, path))


def label_years(spark: SparkSession, path: str) -> DataFrame:
    return B.label_years(B.list_books(read_catalog(spark, path)))


def search_title_or_author(spark: SparkSession, path: str, pattern: str = "") -> DataFrame:
    return B.search_title_or_author(label_years(spark, path), pattern)


def search_titles(spark: SparkSession, path: str, keyword: str = "python") -> DataFrame:
    return B.search_titles(read_catalog(spark, path), keyword)


# Headline summaries of the analyses, with the analyses' defaults.


def priciest_books_summary(spark: SparkSession, path: str) -> DataFrame:
    return M.priciest_books_summary(priciest_books(spark, path))


def largest_publishers_summary(spark: SparkSession, path: str) -> DataFrame:
    return M.largest_publishers_summary(largest_publishers(spark, path))


def best_rated_publishers_summary(spark: SparkSession, path: str) -> DataFrame:
    return M.best_rated_publishers_summary(best_rated_publishers(spark, path))


def long_recent_books_summary(spark: SparkSession, path: str) -> DataFrame:
    return M.long_recent_books_summary(long_recent_books(spark, path))


def deep_discounts_summary(spark: SparkSession, path: str) -> DataFrame:
    return M.deep_discounts_summary(deep_discounts(spark, path))


def many_author_books_summary(spark: SparkSession, path: str) -> DataFrame:
    return M.many_author_books_summary(many_author_books(spark, path))


def widely_rated_books_summary(spark: SparkSession, path: str) -> DataFrame:
    return M.widely_rated_books_summary(widely_rated_books(spark, path))


def busy_author_years_summary(spark: SparkSession, path: str) -> DataFrame:
    return M.busy_author_years_summary(busy_author_years(spark, path))


def search_titles_summary(spark: SparkSession, path: str, keyword: str = "python") -> DataFrame:
    return M.search_titles_summary(search_titles(spark, path, keyword))


def author_streaks_summary(spark: SparkSession, path: str) -> DataFrame:
    return M.author_streaks_summary(author_streaks(spark, path))


def multi_publisher_author_years_summary(spark: SparkSession, path: str) -> DataFrame:
    return M.multi_publisher_author_years_summary(multi_publisher_author_years(spark, path))


def rating_outliers_summary(spark: SparkSession, path: str) -> DataFrame:
    return M.rating_outliers_summary(rating_outliers(spark, path))


def best_rated_large_publishers_summary(spark: SparkSession, path: str) -> DataFrame:
    return M.best_rated_large_publishers_summary(best_rated_large_publishers(spark, path))


def pages_by_format_share(spark: SparkSession, path: str) -> DataFrame:
    return M.pages_by_format_share(pages_by_format(spark, path))


# Reports, checks and search over the stored catalog.


def publisher_trends(spark: SparkSession, path: str) -> DataFrame:
    return R.publisher_trends(read_catalog(spark, path))


def price_histogram(spark: SparkSession, path: str, width=10) -> DataFrame:
    return R.price_histogram(read_catalog(spark, path), width)


def page_histogram(spark: SparkSession, path: str, width: int = 100) -> DataFrame:
    return R.page_histogram(read_catalog(spark, path), width)


def price_by_category(spark: SparkSession, path: str) -> DataFrame:
    return R.price_by_category(read_catalog(spark, path))


def language_share(spark: SparkSession, path: str) -> DataFrame:
    return R.language_share(read_catalog(spark, path))


def price_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return R.price_percentiles(read_catalog(spark, path))


def approx_category_authors(spark: SparkSession, path: str) -> DataFrame:
    return R.approx_category_authors(read_catalog(spark, path))


def isbn_check(spark: SparkSession, path: str) -> DataFrame:
    return I.isbn_check(read_catalog(spark, path))


def isbn_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return I.isbn_conflicts(read_catalog(spark, path))


def check_catalog(spark: SparkSession, path: str) -> DataFrame:
    return I.check_catalog(read_catalog(spark, path))


def search_text(spark: SparkSession, path: str, terms=("python",)) -> DataFrame:
    return S.search_text(read_catalog(spark, path), terms)


def filter_books(spark: SparkSession, path: str, **conditions) -> DataFrame:
    return S.filter_books(read_catalog(spark, path), **conditions)


def duplicate_editions(spark: SparkSession, path: str) -> DataFrame:
    cat = read_catalog(spark, path)
    return S.duplicate_editions(cat.books, cat.book_authors)


def write_catalog(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Copy the catalog at ``path`` to ``target`` as a new committed version; rows written per table."""
    target = target or storage.scratch_path(spark, "catalog")
    return write_catalog_tables(spark, read_catalog(spark, path), target)


def catalog_sql(spark: SparkSession, path: str, text: str = BOOKS_PER_YEAR_SQL, args: dict | None = None) -> DataFrame:
    """Any SQL statement over the seven catalog tables, in Spark's dialect."""
    return run_catalog_sql(spark, read_catalog(spark, path), text, args)


# Search log jobs: the log sits beside the catalog tables.


def _log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.KEYWORD_QUERIES).parquet(f"{path}/keyword_queries.parquet")


def batch_keyword_search(spark: SparkSession, path: str) -> DataFrame:
    return S.batch_keyword_search(read_catalog(spark, path).books, _log(spark, path))


def batch_regex_search(spark: SparkSession, path: str) -> DataFrame:
    return S.batch_regex_search(read_catalog(spark, path).books, _log(spark, path))


def ranked_search(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    return S.ranked_search(read_catalog(spark, path).books, _log(spark, path), k)


def topic_suggestions(spark: SparkSession, path: str) -> DataFrame:
    return S.topic_suggestions(read_catalog(spark, path).books, _log(spark, path), read_topics(spark, path))


def keyword_popularity(spark: SparkSession, path: str, top: int = 10) -> DataFrame:
    return S.keyword_popularity(_log(spark, path), top)


def approx_top_keywords(spark: SparkSession, path: str, k: int = 20) -> DataFrame:
    return S.top_keywords(_log(spark, path), k)


def similar_descriptions(spark: SparkSession, path: str, threshold: float = 0.8) -> DataFrame:
    return SIM.similar_descriptions(read_catalog(spark, path).books, threshold)


def coauthor_components(spark: SparkSession, path: str) -> DataFrame:
    return G.coauthor_components(read_catalog(spark, path).book_authors)


def category_classifier(spark: SparkSession, path: str) -> DataFrame:
    cat = read_catalog(spark, path)
    return C.category_classifier(cat.books, cat.categories, cat.book_categories)


def classifier_holdout_accuracy(spark: SparkSession, path: str) -> DataFrame:
    """Held-out accuracy of the category classifier (train on ids ending in a letter, '-' or '_')."""
    cat = read_catalog(spark, path)
    return C.holdout_accuracy(cat.books, cat.categories, cat.book_categories)


def publisher_ties(spark: SparkSession, path: str, over: int = 1) -> DataFrame:
    """Pairs of publishers that have several authors in common."""
    return REL.publisher_ties(read_catalog(spark, path), over)


def search_corrections(spark: SparkSession, path: str) -> DataFrame:
    """A correction for every searched word that no title contains."""
    return COR.search_corrections(_log(spark, path), read_catalog(spark, path).books)
