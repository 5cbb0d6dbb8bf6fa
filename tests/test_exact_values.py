"""Rules that small differences in text or numbers decide."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
from oracle import data_dir
from pyspark.sql import functions as F
from folio.functions.exprs import words
from folio.operators.browse import title_like
from folio.operators.clean import _year
from folio.operators.integrity import isbn13_valid
from folio.plans import catalog_jobs as J


def one_column(spark, values, expression):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("v"))).collect()]


def test_a_final_line_break_is_a_character(spark):
    assert one_column(spark, ["9780306406157", "9780306406157\n"], isbn13_valid) == [True, False]
    assert one_column(spark, ["2015", "2015\n", "0000002015", "99999999999"], _year) == [2015, None, 2015, None]


def test_words_are_found_before_they_are_lower_cased(spark):
    assert one_column(spark, ["\u0130stanbul X", None], words) == [["i\u0307stanbul", "x"], []]


def test_a_backslash_makes_the_next_character_literal(spark):
    titles = spark.createDataFrame([("a%b",), ("axb",), ("a\\b",)], "book_title string")
    for keyword, hits in ((r"a\xb", {"axb"}), (r"a\%b", {"a%b"}), (r"a\\b", {"a\\b"}), ("a%b", {"a%b", "axb", "a\\b"}), ("a\\", {"a\\b"})):
        assert {r[0] for r in titles.where(title_like(F.lit(keyword))).collect()} == hits, keyword


def test_publishers_by_number_of_books(spark):
    path = data_dir("sf0.01")
    names = {r["publisher_id"]: r["publisher_name"] for r in pq.read_table(f"{path}/publishers.parquet").to_pylist()}
    counts = Counter(i for i in pq.read_table(f"{path}/books.parquet")["publisher_id"].to_pylist() if i in names)
    ranked = sorted(((names[i], n) for i, n in counts.items()), key=lambda x: (-x[1], x[0]))
    assert [tuple(r) for r in J.largest_publishers(spark, path).collect()] == ranked[:1]
    assert sorted(map(tuple, J.large_publishers(spark, path).collect())) == sorted(x for x in ranked if x[1] > 10)
    summary = J.largest_publishers_summary(spark, path).first()
    assert (summary["top_publisher"], summary["top_count"], summary["n_publishers"]) == (*ranked[0], 1)
