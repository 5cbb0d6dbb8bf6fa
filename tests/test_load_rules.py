"""Load rules on small hand-built pages: validation, parsing, dedupe, dimensions, links."""

from __future__ import annotations

from decimal import Decimal

from pagekit import item, page, pages_df, topics_df
from pyspark.sql import functions as F

from folio.operators import clean as C
from folio.operators import normalize as N
from folio.plans import load as L
from folio.sources.pages import plan_pages, scan_item_variants, scan_items


def _run(spark, rows, load_id=1):
    return L.prepare_run(pages_df(spark, rows), load_id)


def _reasons(spark, rows):
    v = _run(spark, rows).validated
    return {(r.search_ord, r.item_pos): r.reject_reason for r in v.select("search_ord", "item_pos", "reject_reason").collect()}


def test_plan_pages(spark):
    topics = topics_df(spark, [(1, "a", 500), (2, "b", 37), (3, "c", None), (4, "d", 0), (5, "e", 41)])
    got = {(r.search_ord, r.start_index): r.page_len for r in plan_pages(topics).collect()}
    assert sum(1 for k in got if k[0] == 1) == 13 and got[(1, 480)] == 20
    assert got[(2, 0)] == 37 and sum(1 for k in got if k[0] == 2) == 1
    assert sum(1 for k in got if k[0] == 3) == 13
    assert not any(k[0] == 4 for k in got)
    assert got[(5, 40)] == 1


def test_scan_picks_latest_usable_copy_and_skips_bad_bodies(spark):
    rows = [
        page(1, 0, "k", 0, [item("old")], minutes=0),
        page(2, 0, "k", 0, [item("new1"), item("new2")], minutes=5),
        page(3, 0, "k", 0, raw='{"items": [', minutes=9),          # cut-off body, never usable
        page(4, 0, "k", 0, [item("err")], status=503, minutes=10),
        page(5, 0, "k", 40, raw="{}"),
        page(6, 0, "k", 80, raw='{"error": {"code": 429}}'),
        page(7, 0, "k", 120, raw="[1, 2]"),
        page(7, 0, "k", 120, raw="[1, 2]"),
        page(8, 0, "k", 160, raw='{"items": [1, null, "x", {"id": "z"}]}'),
    ]
    got = scan_items(pages_df(spark, rows)).collect()
    assert [(r.start_index, r.item_pos) for r in got] == [(0, 0), (0, 1), (160, 0), (160, 1), (160, 2), (160, 3)]
    assert '"new1"' in got[0].item and got[2].item == "1" and got[3].item == "null"


def test_reject_reasons(spark):
    long_title = "x" * 501
    items = [
        item(None),                                                  # 0 no id
        item(""),                                                    # 1 empty id
        item("a", title=long_title),                                 # 2 too long title
        item("b", extra_vi={"averageRating": 10}),                   # 3 overflow
        item("c", extra_vi={"pageCount": "many"}),                   # 4 shape
        item("d", authors=["A", None]),                              # 5 null element
        {"id": "e", "volumeInfo": "oops"},                           # 6 shape
        {"id": 17, "volumeInfo": {}},                                # 7 shape (id not text)
        item("f", extra_vi={"averageRating": 9.995}),                # 8 overflow after rounding
        item("g", extra_vi={"averageRating": 9.994}),                # 9 valid
        item("h", sale={"retailPrice": {"amount": 99999999.995, "currencyCode": "USD"}}),  # 10 overflow
        item("i", sale={"retailPrice": {"amount": 1, "currencyCode": "USDX"}}),            # 11 too long
        item("j", extra_vi={"industryIdentifiers": [{"type": "ISBN_13", "identifier": "9" * 51}]}),  # 12
        item("k", authors=["A", 3]),                                 # 13 shape
        item("l", title=None),                                       # 14 valid, title NA
        item("m", extra_vi={"pageCount": 12.0}),                     # 15 shape
    ]
    got = _reasons(spark, [page(1, 0, "k", 0, items)])
    want = ["no_id", "no_id", "too_long", "overflow", "shape", "null_element", "shape", "shape",
            "overflow", None, "overflow", "too_long", "too_long", "shape", None, "shape"]
    assert [got[(0, i)] for i in range(len(items))] == want


def test_long_search_key_rejects_its_items(spark):
    got = _reasons(spark, [page(1, 0, "k" * 256, 0, [item("a")])])
    assert got[(0, 0)] == "too_long"


def test_parse_defaults_year_lists_and_rounding(spark):
    items = [
        item("a", date="1800", authors=["A", "", "B"], extra_vi={"imageLinks": {"a": "é"}}),
        item("b", date="2024-12", authors=[]),
        item("c", date="2015-06-15", extra_vi={"averageRating": 4.555},
             sale={"retailPrice": {"amount": 12.345, "currencyCode": "EUR"}, "isEbook": True}),
        item("d", date="1799"), item("e", date="2025"), item("f", date="19??"),
        item("g", date="2010*"), item("h", date="-500"), item("i", date=""), item("j"),
    ]
    rows = {r.book_id: r for r in C.parse_items(_run(spark, [page(1, 0, "k", 0, items)]).validated).collect()}
    assert rows["a"].publication_year == 1800 and rows["a"].book_authors == "A, , B"
    assert rows["a"].imageLinks == '{"a":"é"}' and rows["b"].imageLinks == "{}"
    assert rows["b"].publication_year == 2024 and rows["b"].book_authors == "NA"
    assert rows["c"].publication_year == 2015 and rows["c"].averageRating == Decimal("4.56")
    assert rows["c"].amount_retailPrice == Decimal("12.35") and rows["c"].isEbook is True
    for k in "defghij":
        assert rows[k].publication_year is None
    j = rows["j"]
    assert (j.book_title, j.publisher_name, j.country, j.saleability, j.ratingsCount) == ("T", "Unknown", "NA", "NA", 0)
    assert (j.text_readingModes, j.image_readingModes, j.isEbook, j.categories) == (False, False, False, "NA")


def test_first_valid_copy_wins(spark):
    rows = [
        page(1, 0, "zero", 0, [item("dup", publisher="P0"), item("bad", extra_vi={"pageCount": "x"})]),
        page(2, 1, "one", 0, [item("dup", publisher="Loser"), item("bad", publisher="P1")]),
    ]
    run = _run(spark, rows)
    kept = {r.book_id: r for r in C.dedupe_items(run.kept).collect()}
    assert kept["dup"].search_key == "zero" and kept["dup"].copies == 2
    assert kept["bad"].search_key == "one" and kept["bad"].copies == 1
    pubs = sorted(r.publisher_name for r in run.publishers.collect())
    assert pubs == ["P0", "P1"]


def test_name_groups_spelling_and_ids(spark):
    items = [
        item("a", authors=["José", "jose"]),
        item("b", authors=["JOSE", "jose "], publisher="p" * 256),
        item("c", authors=["A", "A", "B"], extra_vi={
            "categories": ["X", "X", ""],
            "industryIdentifiers": [{"type": "ISBN_10", "identifier": "1"}, {"type": "ISBN_10", "identifier": "1"}],
        }),
    ]
    run = _run(spark, [page(1, 0, "k", 0, items)])
    authors = sorted((r.author_id, r.author_name) for r in run.authors.collect())
    assert [n for _, n in authors] == ["José", "jose ", "A", "B"]
    links = N.link_authors(run.kept, run.authors).collect()
    assert sorted((r.book_id, r.author_name) for r in links) == [
        ("a", "José"), ("b", "José"), ("b", "jose "), ("c", "A"), ("c", "B")]
    cats = N.link_categories(run.kept, run.categories).collect()
    assert sorted(r.category_name for r in cats) == ["", "X"]
    books = {r.book_id: r for r in N.build_books(run.kept, run.publishers).collect()}
    assert books["b"].publisher_id is None and books["a"].publisher_id is not None
    idents = N.build_identifiers(run.kept).collect()
    assert len(idents) == 2 and len({r.identifier_id for r in idents}) == 2


def test_load_report_counts_every_topic(spark):
    topics = topics_df(spark, [(0, "zero", 40), (1, "one", 40), (2, "empty", 40)])
    rows = [
        page(1, 0, "zero", 0, [item("a"), item("b"), item(None)]),
        page(2, 1, "one", 0, [item("a"), item("c")]),
    ]
    run = _run(spark, rows)
    rep = {r.search_ord: (r.imported, r.duplicates, r.rejected) for r in N.load_report(topics, run.validated, run.kept).collect()}
    assert rep == {0: (2, 0, 1), 1: (1, 1, 0), 2: (0, 0, 0)}


def test_item_variants_keep_positions(spark):
    rows = [page(1, 3, "k", 80, [item("a"), item("b")])]
    got = scan_item_variants(pages_df(spark, rows), 1).select("start_index", "item_pos", F.col("v").isNotNull()).collect()
    assert [tuple(r) for r in got] == [(80, 0, True), (80, 1, True)]


def test_one_name_on_half_of_all_books_is_not_shuffled(spark, tmp_out):
    """The rows of a very frequent name get their id where they are; results are those of a plain join."""
    n = F.col("id")
    rows = spark.range(40_000).select(n.alias("book_id"), F.when(n % 2 == 0, "UNKNOWN").when(n % 50 == 1, None).otherwise(F.concat(F.lit("n"), n % 9000)).alias("name"))
    rows.write.parquet(f"{tmp_out}/rows")
    dim = spark.range(8000).select(F.col("id").alias("publisher_id"), F.when(F.col("id") == 0, "unknown").otherwise(F.concat(F.lit("N"), "id")).alias("publisher_name"))
    dim.write.parquet(f"{tmp_out}/dim")
    rows, dim = spark.read.parquet(f"{tmp_out}/rows"), spark.read.parquet(f"{tmp_out}/dim")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the dimension were large
    try:
        found = N.with_ids(rows, dim, "publisher_id", "publisher_name")
        got = {r.book_id: r.publisher_id for r in found.collect()}
        others = found.where("publisher_id > 0 or publisher_id is null")
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == {i: 0 if i % 2 == 0 else None if i % 50 == 1 or not 0 < i % 9000 < 8000 else i % 9000 for i in range(40_000)}
    assert others.count() == 20_000 and plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" in plan


def test_fields_of_opened_objects_are_judged_by_their_own_type(spark):
    """Each item is made up, with one field of another JSON type, null or missing."""
    cases = {
        '{"id": "a", "volumeInfo": "x"}': "shape", '{"id": "a", "volumeInfo": null}': None, '{"id": "a"}': None,
        '{"id": "a", "volumeInfo": {"imageLinks": []}}': "shape", '{"id": "a", "volumeInfo": {"imageLinks": {}}}': None,
        '{"id": "a", "volumeInfo": {"authors": {}}}': "shape", '{"id": "a", "volumeInfo": {"authors": null}}': None,
        '{"id": "a", "saleInfo": {"listPrice": 3}}': "shape", '{"id": "a", "saleInfo": {"listPrice": {"amount": "3"}}}': "shape",
        "[]": "shape", "null": "shape", "{}": "no_id",
    }
    items = spark.createDataFrame([("k", t) for t in cases], "search_key string, t string").withColumn("v", F.parse_json("t"))
    assert set(C.OPENED.values()) <= set(C.opened(items).columns)
    assert {r.t: r.reject_reason for r in C.validate(items).collect()} == cases


def test_loads_store_valid_items_as_columns_and_only_rejected_ones_as_json(spark):
    """The pages are made up; the second has valid items beside one of a wrong type and some that share its field names."""
    wrong = item("w", extra_vi={"pageCount": "many"})
    rows = [
        page(1, 0, "k", 0, [item("a", authors=["A"], extra_vi={"averageRating": 4.5}), item("b", extra_vi={"averageRating": 4}), item("")]),
        page(2, 0, "k", 40, [wrong, item("c", authors=["B", "C"]), item("d", extra_vi={"other": {"title": 1}}), item("e", authors=["D", None])]),
        page(3, 0, "k", 80, raw='{"items": [null, {"id": "f", "volumeInfo": {"averageRating": 1e60}}, {"id": "g", "volumeInfo": {"industryIdentifiers": [null]}}]}'),
        page(4, 0, "k", 120, raw='{"items": [{"id": "h", "saleInfo": {"listPrice": {"amount": 123456789012345678901234567890}}}]}'),
        page(5, 0, "k", 160, raw='{"items": [{"id": "i", "volumeInfo": {"title": "t"}}, {"id": "j", "volumeInfo": {"title": 5}}]}'),
    ]
    items = scan_item_variants(pages_df(spark, rows), 1)
    settled, validated = C.settle(items), C.validate(items)
    assert not any("variant" in kind for _, kind in settled.dtypes)
    assert {r.item is None for r in C.accepted(settled).select("book_id").join(settled, "book_id").collect()} == {True}
    for got, expected in ((C.accepted(settled), C.parse(validated)), (C.rejected(settled), C.quarantine(validated))):
        assert sorted(map(repr, got.select(*expected.columns).collect())) == sorted(map(repr, expected.collect()))
    assert [r.book_id for r in C.accepted(settled).orderBy("book_id").collect()] == ["a", "b", "c", "d", "i"]
    assert {(r.start_index, r.item_pos): r.reject_reason for r in C.rejected(settled).collect()} == {
        (0, 2): "no_id", (40, 0): "shape", (40, 3): "null_element", (80, 0): "shape", (80, 1): "overflow", (80, 2): "shape",
        (120, 0): "overflow", (160, 1): "shape"}
