"""Physical plans: no cartesian products or nested-loop joins, no row-at-a-time Python, filters pushed down."""

from __future__ import annotations

import pytest
from oracle import data_dir

from folio.plans import catalog_jobs as J
from folio.plans import load_jobs as LJ

JOBS = [
    J.format_share, J.largest_publishers, J.best_rated_publishers, J.priciest_books, J.long_recent_books,
    J.deep_discounts, J.pages_by_format, J.prolific_authors, J.large_publishers, J.pages_by_category,
    J.many_author_books, J.widely_rated_books, J.busy_author_years, J.priciest_years, J.author_streaks,
    J.multi_publisher_author_years, J.price_by_format, J.rating_outliers, J.best_rated_large_publishers,
    J.search_titles, J.publisher_trends, J.price_by_category, J.check_catalog, J.isbn_conflicts,
    J.duplicate_editions, J.keyword_popularity, J.batch_keyword_search, J.search_text, J.filter_books,
    LJ.scan_items, LJ.validate_items, LJ.dedupe_items, LJ.build_books, LJ.link_authors, LJ.build_identifiers,
    LJ.load_report, LJ.missing_pages, LJ.topic_overlap, LJ.price_rating_changes, LJ.latest_versions,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_product_joins_or_row_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(J.long_recent_books(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(publication_year), IsNotNull(pageCount), GreaterThan(publication_year,2010)" in plan
    assert "ReadSchema: struct<book_title:string,book_authors:string,pageCount:int,publication_year:int>" in plan


def test_top_k_is_a_bounded_sort(spark):
    assert "TakeOrderedAndProject" in _plan(J.priciest_books(spark, data_dir("sf0.01")))
