"""Similarity, co-author components, the classifier and approximate reports, against plain Python."""

from __future__ import annotations

import collections
import itertools
import re

import pyarrow.parquet as pq
import pytest
from oracle import data_dir

from folio.plans import catalog_jobs as J


def _words(t):
    return re.findall(r"[^\W_]+", (t or "").lower())


def test_similar_descriptions_finds_true_pairs(spark):
    path = data_dir("sf0.01")
    books = pq.read_table(f"{path}/books.parquet").to_pylist()
    sh = {}
    for b in books:
        w = _words(b["book_description"])
        s = {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
        if s:
            sh[b["book_id"]] = s
    truth = {}
    for a, b in itertools.combinations(sorted(sh), 2):
        j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
        if j >= 0.8:
            truth[(a, b)] = j
    got = {(r.book_a, r.book_b): r.similarity for r in J.similar_descriptions(spark, path).collect()}
    found = [p for p in truth if p in got]
    assert len(found) >= 0.95 * len(truth)
    for p, s in got.items():
        a, b = p
        j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
        assert j >= 0.6 and abs(s - j) <= 0.05 and a < b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coauthor_components_match_union_find(spark, folder):
    path = data_dir(folder)
    links = pq.read_table(f"{path}/book_authors.parquet").to_pylist()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_book = collections.defaultdict(list)
    for r in links:
        parent.setdefault(r["author_id"], r["author_id"])
        by_book[r["book_id"]].append(r["author_id"])
    for authors in by_book.values():
        for a in authors[1:]:
            ra, rb = find(authors[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {a: find(a) for a in parent}
    members = collections.defaultdict(list)
    for a, c in comp.items():
        members[c].append(a)
    want = sorted((a, min(members[c]), len(members[c])) for a, c in comp.items())
    got = sorted(tuple(r) for r in J.coauthor_components(spark, path).collect())
    assert got == want


def test_classifier_covers_every_unlabelled_book(spark):
    path = data_dir("sf0.01")
    books = {r["book_id"] for r in pq.read_table(f"{path}/books.parquet").to_pylist()}
    linked = {r["book_id"] for r in pq.read_table(f"{path}/book_categories.parquet").to_pylist()}
    cats = {r["category_id"] for r in pq.read_table(f"{path}/categories.parquet").to_pylist()}
    got = J.category_classifier(spark, path).collect()
    assert sorted(r.book_id for r in got) == sorted(books - linked)
    assert all(r.category_id in cats for r in got)


def test_classifier_holdout_accuracy(spark):
    row = J.classifier_holdout_accuracy(spark, data_dir("sf0.1")).collect()[0]
    assert row.accuracy >= 0.5


def test_price_percentiles_within_rank_error(spark):
    path = data_dir("sf0.01")
    books = pq.read_table(f"{path}/books.parquet").to_pylist()
    by_cur = collections.defaultdict(list)
    for b in books:
        if b["amount_retailPrice"] is not None and b["currencyCode_retailPrice"] is not None:
            by_cur[b["currencyCode_retailPrice"]].append(b["amount_retailPrice"])
    got = {r.currency: r for r in J.price_percentiles(spark, path).collect()}
    assert set(got) == set(by_cur)
    for cur, vals in by_cur.items():
        vals.sort()
        n = len(vals)
        r = got[cur]
        assert r.book_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_approx_category_authors_within_error(spark):
    path = data_dir("sf0.01")
    bc = pq.read_table(f"{path}/book_categories.parquet").to_pylist()
    ba = pq.read_table(f"{path}/book_authors.parquet").to_pylist()
    names = {r["category_id"]: r["category_name"] for r in pq.read_table(f"{path}/categories.parquet").to_pylist()}
    authors = collections.defaultdict(set)
    for r in ba:
        authors[r["book_id"]].add(r["author_id"])
    d = collections.defaultdict(set)
    for r in bc:
        d[names[r["category_id"]]] |= authors.get(r["book_id"], set())
    want = {k: len(v) for k, v in d.items() if v}
    got = {r.category_name: r.authors_estimate for r in J.approx_category_authors(spark, path).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] + 1 for k in want)


def test_top_keywords_are_exact(spark):
    path = data_dir("sf0.01")
    log = pq.read_table(f"{path}/keyword_queries.parquet").to_pylist()
    seen, counts = set(), collections.Counter()
    for r in log:
        if r["query_id"] in seen:
            continue
        seen.add(r["query_id"])
        k = (r["query_text"] or "").strip().lower()
        if k:
            counts[k] += 1
    got = [(r.keyword, r.searches) for r in J.approx_top_keywords(spark, path).collect()]
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert got == want
