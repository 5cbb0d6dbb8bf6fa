"""Jobs over several load runs, against plain Python on the runs' own items."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from oracle import data_dir
from pagekit import item
from pyspark.sql import functions as F
from folio.plans import load_jobs as LJ
from folio.sources.pages import effective_pages, read_pages, scan_items


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vanished_books_match_a_page_by_page_search(spark, folder):
    path = data_dir(folder)
    fetched, listed, kept = defaultdict(set), defaultdict(lambda: defaultdict(set)), set()
    for run in (1, 2, 3):
        for r in effective_pages(read_pages(spark, path), run).select("search_ord", "start_index").collect():
            fetched[tuple(r)].add(run)
        for r in LJ.validate_items(spark, path, run).collect():
            if r.book_id is not None:
                listed[r.book_id][run].add((r.search_ord, r.start_index))
                kept |= set() if r.reject_reason else {r.book_id}
    want = set()
    for book in kept:
        last = max(listed[book])
        again = [min((x for x in fetched[p] if x > last), default=None) for p in listed[book][last]]
        if None not in again:
            want.add((book, last, len(again), max(again)))
    assert {tuple(r) for r in LJ.vanished_books(spark, path).collect()} == want
    assert want or folder == "odd"


def paths_of(value, path="$"):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, kinds.get(type(value), "number")
    inner = value.items() if isinstance(value, dict) else ()
    for name, v in inner:
        yield from paths_of(v, f"{path}.{name}")
    for v in value if isinstance(value, list) else ():
        yield from paths_of(v, f"{path}[]")


def fields_of(spark, pages, runs):
    found = defaultdict(int)
    for run in runs:
        for r in scan_items(pages, run).collect():
            for field in set(paths_of(json.loads(r["item"]))):
                found[run, *field] += 1
    return dict(found)


def test_source_fields_match_a_walk_through_all_items(spark, odd):
    pages = LJ._all_pages(spark, odd)
    got = {tuple(r)[:3]: r["items"] for r in LJ.source_fields(spark, odd).collect()}
    assert got == fields_of(spark, pages, range(1, 6))


def test_newest_versions_are_those_of_the_merged_catalog(spark, sf001):
    newest = LJ.catalog_history(spark, sf001).where("to_load is null and from_load <= 3")
    merged = LJ.latest_versions(spark, sf001).alias("m").join(newest.alias("n"), "book_id")
    columns = ("amount_retailPrice", "averageRating", "ratingsCount")
    assert merged.count() > 0
    for c in columns:
        assert merged.where(~F.col(f"m.{c}").eqNullSafe(F.col(f"n.{c}"))).count() == 0
