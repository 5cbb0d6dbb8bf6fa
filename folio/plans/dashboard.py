"""Publishing everything the dashboard shows without user input."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import summaries as M
from folio.plans import catalog_jobs as J
from folio.plans import load as L
from folio.sources import storage
from folio.sources.catalog_io import resolve_root, table_path, write_tables
from folio.sources.pages import read_pages

#: Views computed from the catalog.
ANALYSES = (
    J.count_books,
    J.label_years,
    J.format_share,
    J.priciest_books,
    J.largest_publishers,
    J.best_rated_publishers,
    J.long_recent_books,
    J.deep_discounts,
    J.pages_by_format,
    J.prolific_authors,
    J.large_publishers,
    J.pages_by_category,
    J.many_author_books,
    J.widely_rated_books,
    J.busy_author_years,
    J.priciest_years,
    J.author_streaks,
    J.multi_publisher_author_years,
    J.price_by_format,
    J.rating_outliers,
    J.best_rated_large_publishers,
)

#: Views computed from another view: the step, and the view it takes.
DERIVED = {
    "pages_by_format_share": (M.pages_by_format_share, "pages_by_format"),
    "priciest_books_summary": (M.priciest_books_summary, "priciest_books"),
    "largest_publishers_summary": (M.largest_publishers_summary, "largest_publishers"),
    "best_rated_publishers_summary": (M.best_rated_publishers_summary, "best_rated_publishers"),
    "long_recent_books_summary": (M.long_recent_books_summary, "long_recent_books"),
    "deep_discounts_summary": (M.deep_discounts_summary, "deep_discounts"),
    "many_author_books_summary": (M.many_author_books_summary, "many_author_books"),
    "widely_rated_books_summary": (M.widely_rated_books_summary, "widely_rated_books"),
    "busy_author_years_summary": (M.busy_author_years_summary, "busy_author_years"),
    "author_streaks_summary": (M.author_streaks_summary, "author_streaks"),
    "multi_publisher_author_years_summary": (M.multi_publisher_author_years_summary, "multi_publisher_author_years"),
    "rating_outliers_summary": (M.rating_outliers_summary, "rating_outliers"),
    "best_rated_large_publishers_summary": (M.best_rated_large_publishers_summary, "best_rated_large_publishers"),
}


def dashboard_views(spark: SparkSession, state: str | None = None) -> dict[str, Callable[[str], DataFrame]]:
    """Each view as a function of the version folder it is written to, by name, in an order in which they can be written.

    Analyses read the catalog at ``state``, or the one in the version folder itself.
    """
    def analysed(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[str], DataFrame]:
        return lambda version: job(spark, state or version)

    def derived(step: Callable[[DataFrame], DataFrame], source: str) -> Callable[[str], DataFrame]:
        return lambda version: step(spark.read.parquet(table_path(version, source)))

    return {job.__name__: analysed(job) for job in ANALYSES} | {name: derived(*how) for name, how in DERIVED.items()}


def dashboard_refresh(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Publish each dashboard view under ``target`` as a table named after its job; returns rows per view.

    All views are computed from one version of the catalog, whatever is loaded
    meanwhile, and appear together as one committed version. Each analysis is
    computed once: its summary reads what was written for it.
    """
    target = target or storage.scratch_path(spark, "dashboard")
    views = dashboard_views(spark, resolve_root(spark, path))
    version, _ = write_tables(spark, {}, target, extra=views)
    counts = [(name, spark.read.parquet(table_path(version, name)).count()) for name in views]
    return spark.createDataFrame(counts, "view string, row_count bigint")


def view_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows ``after`` has, how many of them are new, and how many of ``before`` are gone.

    Rows are equal if all columns are, NULL included; repeated rows count as often as they occur.
    """
    sides = before.withColumn("_now", F.lit(0)).unionByName(after.withColumn("_now", F.lit(1)))
    rows = sides.groupBy(*after.columns).agg(F.sum("_now").alias("now"), F.sum(1 - F.col("_now")).alias("then"))
    more = F.col("now") - F.col("then")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return rows.select("now", more.alias("more")).agg(
        total("now").alias("row_count"), total(F.greatest("more", F.lit(0))).alias("added"),
        total(F.greatest(-F.col("more"), F.lit(0))).alias("removed"))


def nightly_update(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Merge the runs of ``update_pages`` into the catalog, publish it with all its views, and count changes per view.

    The first run under ``target`` starts from the catalog stored at ``path``, which stays as it is; later ones go on
    from what was published last and skip runs already merged. The seven tables, the quarantine and the views appear
    as one committed version, so a reader never sees views of another catalog.
    """
    target = target or storage.scratch_path(spark, "nightly")
    if storage.committed_versions(spark, target):
        current = views_before = resolve_root(spark, target)
    else:
        current = resolve_root(spark, path)
        shown = storage.scratch_path(spark, "views-before")
        dashboard_refresh(spark, current, shown)
        views_before = resolve_root(spark, shown)
    merged = storage.scratch_path(spark, "merged-catalog")
    L.refresh_catalog(spark, merged, read_pages(spark, path, "update_pages"), source=current)
    stored = L.read_stored(spark, merged, current)
    views = dashboard_views(spark)
    record = {L.VERSIONS: stored.versions, L.RUNS: stored.runs, L.QUARANTINE: stored.quarantine}
    version, _ = write_tables(spark, stored.catalog.tables(), target, extra=record | views)

    def changes(name: str) -> DataFrame:
        before, after = (spark.read.parquet(table_path(at, name)) for at in (views_before, version))
        return view_changes(before, after).select(F.lit(name).alias("view"), "*")

    return reduce(DataFrame.unionByName, [changes(name) for name in views])
