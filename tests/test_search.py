"""Search jobs against brute-force versions, and browse edge cases on small made-up rows."""

from __future__ import annotations

import collections
import re

import pyarrow.parquet as pq
import pytest
from oracle import data_dir
from pyspark.sql import functions as F

from folio.operators import browse as B
from folio.plans import catalog_jobs as J
from folio.sources.catalog_io import Catalog


def test_batch_regex_search_matches_checking_every_book(spark):
    path = data_dir("sf0.01")
    got = {r.query_text: (r.searches, r.valid, r.hits) for r in J.batch_regex_search(spark, path).collect()}
    books = spark.read.parquet(f"{path}/books.parquet").select("book_title", "book_authors")
    log = spark.read.parquet(f"{path}/keyword_queries.parquet").where(
        (F.col("mode") == "browse") & F.col("query_text").isNotNull()
    )
    texts = log.groupBy(F.col("query_text").alias("t")).agg(F.count_distinct("query_id").alias("n")).collect()
    assert set(got) == {r.t for r in texts}
    valid = [r.t for r in texts if got[r.t][1]]
    assert "(unclosed" in got and got["(unclosed"][1] is False and got["(unclosed"][2] is None
    pats = spark.createDataFrame([(t,) for t in valid], "t string")
    brute = (
        pats.crossJoin(books)
        .where(F.coalesce(B.regex_matches(F.col("book_title"), F.col("t")), F.lit(False))
               | F.coalesce(B.regex_matches(F.col("book_authors"), F.col("t")), F.lit(False)))
        .groupBy("t").count().collect()
    )
    want = collections.Counter({r.t: r["count"] for r in brute})
    for r in texts:
        assert got[r.t][0] == r.n
        if got[r.t][1]:
            assert got[r.t][2] == want.get(r.t, 0), r.t


def test_search_text_matches_plain_python(spark):
    path = data_dir("sf0.01")
    terms = ["river", "THE north"]
    got = {r.book_id: r.matches for r in J.search_text(spark, path, terms).collect()}
    want = {}
    q = {w for t in terms for w in re.findall(r"[^\W_]+", t.lower())}
    for b in pq.read_table(f"{path}/books.parquet").to_pylist():
        words = [w for c in ("book_title", "book_subtitle", "book_description")
                 for w in re.findall(r"[^\W_]+", (b[c] or "").lower())]
        if q <= set(words):
            want[b["book_id"]] = sum(1 for w in words if w in q)
    assert got == want


def test_search_text_without_words_matches_nothing(spark):
    assert J.search_text(spark, data_dir("sf0.01"), ["  ", "!!"]).count() == 0


def test_filter_books(spark):
    path = data_dir("sf0.01")
    got = J.filter_books(spark, path, year_from=2000, currency="USD", min_rating=3,
                         order_by="averageRating", descending=True).collect()
    books = pq.read_table(f"{path}/books.parquet").to_pylist()
    want = [b for b in books if b["publication_year"] is not None and b["publication_year"] >= 2000
            and b["currencyCode_retailPrice"] == "USD" and b["averageRating"] is not None and b["averageRating"] >= 3]
    want.sort(key=lambda b: (-b["averageRating"], b["book_id"]))
    assert [r.book_id for r in got] == [b["book_id"] for b in want]


def test_filter_books_by_category_ignores_case_and_accents(spark):
    path = data_dir("sf0.01")
    cats = pq.read_table(f"{path}/categories.parquet").to_pylist()
    name = next(c["category_name"] for c in cats if c["category_name"])
    got = {r.book_id for r in J.filter_books(spark, path, category=name.upper()).collect()}
    links = pq.read_table(f"{path}/book_categories.parquet").to_pylist()
    ids = {c["category_id"] for c in cats if c["category_name"].lower() == name.lower()}
    assert got == {r["book_id"] for r in links if r["category_id"] in ids}


def test_duplicate_editions_match_plain_python(spark):
    path = data_dir("odd")
    books = pq.read_table(f"{path}/books.parquet").to_pylist()
    links = pq.read_table(f"{path}/book_authors.parquet").to_pylist()
    authors = collections.defaultdict(set)
    for r in links:
        authors[r["book_id"]].add(r["author_id"])
    groups = collections.defaultdict(list)
    for b in books:
        if b["book_title"] != "NA" and authors.get(b["book_id"]):
            key = (" ".join(b["book_title"].split()).upper().lower(), tuple(sorted(authors[b["book_id"]])))
            groups[key].append(b["book_id"])
    want = sorted((i, min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g)
    got = sorted(tuple(r) for r in J.duplicate_editions(spark, path).collect())
    assert got == want


@pytest.fixture()
def tiny(spark):
    # Made-up books for the test.
    rows = [
        ("1", "Data", "Ann"), ("2", "Big Data", "Bob"), ("3", "ABC", "Ann"), ("4", "O'Rourke Tales", None),
        ("5", "ÉCOLE", "Zoé"), ("6", "100% sure", "Cy"), ("7", None, "x"),
    ]
    df = spark.createDataFrame(rows, "book_id string, book_title string, book_authors string")
    return Catalog(books=df.withColumn("averageRating", F.lit(None).cast("decimal(3,2)"))
                   .withColumn("publication_year", F.lit(None).cast("int")))


def test_browse_regex_edges(spark, tiny):
    titles = lambda p: sorted(r.book_title for r in B.search_title_or_author(tiny.books, p).collect() if r.book_title)
    assert titles("^da.a") == ["Data"]
    assert titles("école") == ["ÉCOLE"]
    assert len(B.search_title_or_author(tiny.books, "").collect()) == 7
    with pytest.raises(Exception):
        B.search_title_or_author(tiny.books, "(unclosed").collect()


def test_keyword_wildcards_and_quotes(spark, tiny):
    hits = lambda k: sorted(r.book_title for r in B.search_titles(tiny, k).collect())
    assert hits("a_c") == ["ABC"]
    assert hits("o'r") == ["O'Rourke Tales"]
    assert hits("100\\%") == ["100% sure"]
    assert hits("") == sorted(t for t in ["Data", "Big Data", "ABC", "O'Rourke Tales", "ÉCOLE", "100% sure"])
    assert hits("sure\\") == []
