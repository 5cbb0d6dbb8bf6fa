"""Catalog reports, integrity checks and search-log jobs against DuckDB statements."""

from __future__ import annotations

import pytest
from oracle import data_dir, diff, duck, rows_of_duck, rows_of_spark, same_multiset


def test_plan_pages_matches_duckdb(spark):
    from folio.plans import load_jobs as LJ
    from folio.sources.pages import PLAN_PAGES_SQL

    for folder in ("sf0.01", "odd"):
        path = data_dir(folder)
        got = rows_of_spark(LJ.plan_pages(spark, path))
        want = rows_of_duck(duck(path), PLAN_PAGES_SQL)
        assert same_multiset(got, want), diff(got, want)
