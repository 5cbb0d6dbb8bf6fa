"""Ranking, suggestions, name variants, merging into a stored catalog and late data, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

import pytest
from oracle import data_dir
from pagekit import body, item, page, pages_df
from pyspark.sql import functions as F

from folio import schemas
from folio.operators import ranking
from folio.operators.browse import search_title_or_author
from folio.plans import catalog_jobs as J
from folio.plans import load as L
from folio.plans import load_jobs as LJ
from folio.plans.dashboard import DERIVED, dashboard_refresh, nightly_update, view_changes
from folio.sources.catalog_io import Catalog, read_catalog, resolve_root, table_path, write_catalog
from folio.streaming import keyword_counts
from folio.streaming.common import run_to_end

T0 = dt.datetime(2026, 1, 20, 10, 5, tzinfo=dt.timezone.utc)


def books_df(spark, rows):
    """Books from dicts; columns not named are NULL."""
    names = [f.name for f in schemas.BOOKS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.BOOKS)


def log_df(spark, rows):
    return spark.createDataFrame(
        [(i, s, T0, mode, text) for i, s, mode, text in rows], schemas.KEYWORD_QUERIES)


def split(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def test_ranked_search_equals_brute_force(spark):
    path = data_dir("sf0.001")
    books = [(r.book_id, split(r.book_title) + split(r.book_subtitle) + split(r.book_description))
             for r in read_catalog(spark, path).books.collect()]
    texts = [r.query_text for r in J._log(spark, path).where("mode = 'keyword'").collect()]
    n, mean = len(books), sum(len(w) for _, w in books) / len(books)
    df = Counter(w for _, ws in books for w in set(ws))
    want = {}
    for q in {tuple(sorted(set(split(t)))) for t in texts} - {()}:
        scores = []
        for book_id, ws in books:
            f = Counter(ws)
            s = sum(math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * f[w] / (f[w] + 0.3 + 0.9 * len(ws) / mean)
                    for w in q if f[w])
            if s:
                scores.append((-round(s, 6), book_id))
        want.update({(" ".join(q), i + 1): -s for i, (s, _) in enumerate(sorted(scores)[:10])})
    got = {(r.query, r.rank): r.score for r in J.ranked_search(spark, path).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 2e-6 for k in want)


@pytest.mark.parametrize(("size", "cells"), [(10_000, 4_000_000), (150, 1)])
def test_each_block_passes_on_the_best_books_only(spark, monkeypatch, size, cells):
    monkeypatch.setattr(ranking, "BOOKS", size)
    monkeypatch.setattr(ranking, "SEARCHES", 1)
    monkeypatch.setattr(ranking, "CELLS", cells)
    words = {f"b{i:03}": ["tea"] * (i % 5) + ["pot"] * (i % 3 == 0) + ["x"] * (i % 7 + 1) for i in range(600)}
    docs = spark.createDataFrame(list(words.items()), "book_id string, ws array<string>")
    asked = {"pot tea": [("pot", 1.5), ("tea", 0.25)], "tea": [("tea", 0.25)], "x": [("x", 1e-9)]}
    searches = spark.createDataFrame(list(asked.items()), "query string, words array<struct<word string, rarity double>>")
    found = ranking.best_of_blocks(searches, docs, F.lit(3), F.lit(600), F.lit(4.0), 10).collect()
    assert len(found) <= 3 * 10 * (600 // size + 1)
    for query, ws in asked.items():
        scores = [(-round(sum(r * 2.2 * b.count(w) / (b.count(w) + 0.3 + 0.9 * len(b) / 4) for w, r in ws), 6), book_id)
                  for book_id, b in words.items() if any(w in b for w, _ in ws)]
        assert sorted((-r.score, r.book_id) for r in found if r.query == query)[:10] == sorted(scores)[:10]


def test_author_name_variants(spark, tmp_out):
    rows = [page(1, 0, "k", 0, [
        item("a", authors=["Zoë Ray", "zoe ray", "Ann"]), item("b", authors=["zoe ray", "zoe ray", "Ann "]), item("c"),
    ])]
    pages_df(spark, rows).write.parquet(f"{tmp_out}/api_pages.parquet")
    got = {tuple(r) for r in LJ.author_name_variants(spark, tmp_out).collect()}
    assert got == {("Zoë Ray", "Zoë Ray", 1), ("Zoë Ray", "zoe ray", 2)}


def test_repeated_keys_and_text_after_the_object(spark):
    good = '{"items":[{"id":"old"}],' + body([item("a")])[1:]
    rows = [page(1, 0, "k", 0, raw=good), page(2, 0, "k", 40, raw=body([item("b")]) + " xyz"),
            page(3, 0, "k", 80, raw=body([item("c")]) + ",{}")]
    from folio.sources.pages import accept_repeated_keys

    accept_repeated_keys(spark)
    assert [r.book_id for r in L.prepare_run(pages_df(spark, rows), 1).kept.collect()] == ["a"]


def test_refresh_keeps_stored_ids_and_books(spark, tmp_out):
    """Names stored twice use the smallest id, rejects are kept, and a second refresh changes nothing."""
    frame = spark.createDataFrame
    tables = {name: frame([], schema) for name, schema in schemas.CATALOG_TABLES.items()}
    tables["books"] = books_df(spark, [{"book_id": "a", "book_title": "old", "publisher_id": 9},
                                       {"book_id": "z", "book_title": "stays", "publisher_id": 99}])
    tables["publishers"] = frame([(9, "ACME"), (4, "Acme")], schemas.PUBLISHERS)
    tables["authors"] = frame([(7, "Bo"), (5, "BO")], schemas.AUTHORS)
    tables["book_authors"] = frame([("a", 7), ("z", 7), ("z", 70)], schemas.BOOK_AUTHORS)
    source, target = f"{tmp_out}/source", f"{tmp_out}/target"
    write_catalog(spark, Catalog(**tables), source)
    pages = pages_df(spark, [
        page(1, 0, "k", 0, [item("a", "new", ["bo", "Cy"], "acme"), item("r", authors=[None])], load_id=4),
        page(2, 0, "k", 0, [item("n", "added", ["cy"], "New")], load_id=5),
    ])
    for _ in range(2):
        L.refresh_catalog(spark, target, pages, source)
        got = {r.book_id: r for r in L.book_overview(L.read_stored(spark, target)).collect()}
        assert {(k, r.load_id, r.book_title, r.publisher_name, tuple(r.author_names)) for k, r in got.items()} == {
            ("a", 4, "new", "Acme", ("BO", "Cy")), ("n", 5, "added", "New", ("Cy",)),
            ("z", None, "stays", None, ("Bo",)),
        }
        assert [r.book_id for r in L.read_load_extra(spark, target, L.QUARANTINE).collect()] == ["r"]
    assert read_catalog(spark, source).books.where("book_id = 'a'").first().book_title == "old"


def test_quarantine_holds_the_rejected_items(spark):
    path = data_dir("odd")
    got = {(r.search_ord, r.start_index, r.item_pos, r.reject_reason) for r in LJ.quarantine_items(spark, path).collect()}
    verdicts = LJ.validate_items(spark, path).where("reject_reason IS NOT NULL").collect()
    assert got == {(r.search_ord, r.start_index, r.item_pos, r.reject_reason) for r in verdicts}


def test_single_tables_are_stored(spark, tmp_out):
    path = data_dir("odd")
    LJ.build_authors(spark, path, target=tmp_out)
    links = LJ.link_authors(spark, path, target=tmp_out)
    authors = spark.read.parquet(table_path(resolve_root(spark, f"{tmp_out}/authors"), "authors"))
    assert links.count() > 0
    assert links.join(authors, ["author_id", "author_name"], "left_anti").count() == 0


def test_a_search_logged_ten_days_late_counts(spark, tmp_out):
    late = T0 - dt.timedelta(days=10)
    parts = [[(1, "s", late, "keyword", "chess"), (2, "s", T0, "keyword", "chess")],
             [(3, "s", T0 + dt.timedelta(days=3), "keyword", "go")],
             [(4, "s", late, "keyword", "Chess "), (1, "s", late, "keyword", "chess")]]
    for part in parts:
        frame = spark.createDataFrame(part, schemas.KEYWORD_QUERIES).coalesce(1)
        frame.write.mode("append").parquet(f"{tmp_out}/keyword_queries.parquet")
        run_to_end(keyword_counts.start(spark, tmp_out, f"{tmp_out}/out", f"{tmp_out}/progress"))
    got = sorted((r.keyword, r.searches) for r in keyword_counts.current_counts(spark, f"{tmp_out}/out").collect())
    assert got == [("chess", 1), ("chess", 2), ("go", 1)]


def test_dashboard_views_are_published_with_their_rows(spark, tmp_out):
    path = data_dir("odd")
    got = {r.view: r.row_count for r in dashboard_refresh(spark, path, tmp_out).collect()}
    assert len(got) == 34
    assert got["label_years"] == J.label_years(spark, path).count()
    stored = spark.read.parquet(table_path(resolve_root(spark, tmp_out), "format_share"))
    assert stored.columns == J.format_share(spark, path).columns


def test_dashboard_summaries_equal_their_jobs(spark, tmp_out):
    path = data_dir("sf0.01")
    dashboard_refresh(spark, path, tmp_out)
    version = resolve_root(spark, tmp_out)
    for name in DERIVED:
        assert spark.read.parquet(table_path(version, name)).collect() == getattr(J, name)(spark, path).collect(), name


def test_view_changes_count_repeated_rows(spark):
    rows = lambda *values: spark.createDataFrame([(v, [v or 0]) for v in values], "a int, b array<int>")
    assert tuple(view_changes(rows(1, 1, None, 2), rows(1, None, None, 3)).first()) == (4, 2, 2)
    assert tuple(view_changes(rows(1).limit(0), rows(1).limit(0)).first()) == (0, 0, 0)


def test_nightly_update_publishes_catalog_and_views_together(spark, tmp_out):
    path = data_dir("sf0.001")
    first = {r.view: r for r in nightly_update(spark, path, tmp_out).collect()}
    assert len(first) == 34
    before, after = read_catalog(spark, path).books, read_catalog(spark, tmp_out).books
    assert first["label_years"].row_count == after.count()
    assert after.count() - before.count() == first["label_years"].added - first["label_years"].removed > 0
    version = resolve_root(spark, tmp_out)
    assert spark.read.parquet(table_path(version, "format_share")).collect() == J.format_share(spark, version).collect()
    assert spark.read.parquet(table_path(version, "quarantine")).where("reject_reason is null").count() == 0
    again = nightly_update(spark, path, tmp_out).collect()
    assert {(r.view, r.row_count, 0, 0) for r in first.values()} == {tuple(r) for r in again}
