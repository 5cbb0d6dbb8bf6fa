"""Catalog round trips, schema refusal, SQL over the catalog, full loads and run-by-run merges."""

from __future__ import annotations

import glob
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from oracle import data_dir, diff, rows_of_spark, same_multiset
from pyspark.sql import functions as F

from folio import schemas
from folio.plans import catalog_jobs as J
from folio.plans import load as L
from folio.plans import load_jobs as LJ
from folio.sources import catalog_io
from folio.sources import storage
from folio.sources.pages import read_pages


def test_write_then_read_gives_the_same_tables(spark):
    path = data_dir("odd")
    target = tempfile.mkdtemp(prefix="cat-")
    counts = {r.table_name: r.row_count for r in J.write_catalog(spark, path, target=target).collect()}
    src = catalog_io.read_catalog(spark, path)
    back = catalog_io.read_catalog(spark, target)
    for name in schemas.CATALOG_TABLES:
        a, b = getattr(src, name), getattr(back, name)
        assert counts[name] == a.count()
        assert [f.dataType for f in a.schema.fields] == [f.dataType for f in b.schema.fields]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_second_write_replaces_the_first_atomically(spark):
    path = data_dir("sf0.01")
    target = tempfile.mkdtemp(prefix="cat-")
    J.write_catalog(spark, data_dir("odd"), target=target)
    J.write_catalog(spark, path, target=target)
    assert len(storage.committed_versions(spark, target)) == 2
    assert catalog_io.read_catalog(spark, target).books.count() == catalog_io.read_catalog(spark, path).books.count()


def test_read_refuses_a_table_of_another_type(spark):
    root = tempfile.mkdtemp(prefix="bad-")
    src = data_dir("sf0.01")
    for name in schemas.CATALOG_TABLES:
        t = pq.read_table(f"{src}/{name}.parquet")
        if name == "publishers":
            t = t.set_column(0, "publisher_id", pa.array([str(x) for x in t.column(0).to_pylist()]))
        pq.write_table(t, f"{root}/{name}.parquet")
    with pytest.raises(catalog_io.SchemaMismatch):
        LJ.read_catalog_books(spark, root)


def test_catalog_sql_runs_any_statement(spark):
    path = data_dir("sf0.01")
    df = J.catalog_sql(
        spark, path, "SELECT COUNT(*) AS n FROM books b JOIN book_authors ba ON b.book_id = ba.book_id WHERE b.isEbook = :e",
        {"e": True},
    )
    books = pq.read_table(f"{path}/books.parquet").to_pandas()
    links = pq.read_table(f"{path}/book_authors.parquet").to_pandas()
    assert df.collect()[0].n == len(links.merge(books[books.isEbook], on="book_id"))


def test_catalog_sql_leaves_views_as_they_were(spark):
    spark.range(3).createOrReplaceTempView("authors")
    got = J.catalog_sql(spark, data_dir("odd"), "SELECT author_name FROM authors")
    assert spark.table("authors").count() == 3 and not spark.catalog.tableExists("books")
    assert got.count() == pq.read_table(f"{data_dir('odd')}/authors.parquet").num_rows
    spark.catalog.dropTempView("authors")


def test_looking_for_one_book_skips_row_groups(spark, tmp_out):
    """Sorting narrows the groups that can hold an id; their Bloom filters rule out ids that are not there."""
    books = spark.read.parquet(f"{data_dir('sf0.1')}/books.parquet").repartition(1)
    path = f"{tmp_out}/books.parquet"
    catalog_io.findable("books", books).option("parquet.block.size", 100_000).parquet(path)
    groups = [pq.ParquetFile(f).metadata.num_row_groups for f in glob.glob(f"{path}/*.parquet")]
    assert sum(groups) > 5

    def rows_read(book_id):
        found = spark.read.parquet(path).where(F.col("book_id") == book_id)
        hits = len(found.collect())
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return hits, scan.metrics().apply("numOutputRows").value()

    ids = sorted(r.book_id for r in books.select("book_id").collect())
    hits, read = rows_read(ids[len(ids) // 2])
    assert hits == 1 and 0 < read < len(ids) / 3
    assert [rows_read(x + "-")[1] for x in ids[100:1000:100]].count(0) >= 8


def test_full_load_is_whole_and_consistent(spark):
    path = data_dir("sf0.01")
    target = tempfile.mkdtemp(prefix="load-")
    counts = {r.table_name: r.row_count for r in LJ.catalog_load(spark, path, target=target).collect()}
    cat = catalog_io.read_catalog(spark, target)
    assert counts["books"] == LJ.dedupe_items(spark, path).count()
    assert counts["book_authors"] == LJ.link_authors(spark, path).count()
    problems = J.check_catalog(spark, target).collect()
    assert problems == []
    report = L.read_load_extra(spark, target, "load_report")
    assert report.agg(F.sum("imported")).collect()[0][0] == counts["books"]
    totals = L.read_load_extra(spark, target, L.TOTALS).first()
    assert (totals["items"], totals["rejected"]) == tuple(report.agg(F.sum(F.expr("imported + duplicates + rejected")), F.sum("rejected")).first())
    assert cat.industry_identifiers.count() == LJ.build_identifiers(spark, path).count()


def test_merge_of_runs_matches_one_pass_versions(spark):
    path = data_dir("sf0.01")
    target = tempfile.mkdtemp(prefix="upsert-")
    got = rows_of_spark(LJ.catalog_upsert(spark, path, target=target))
    want = rows_of_spark(LJ.latest_versions(spark, path))
    assert same_multiset(got, want), diff(got, want)
    before = len(storage.committed_versions(spark, target))
    L.merge_run(spark, target, read_pages(spark, path), 3)
    assert len(storage.committed_versions(spark, target)) == before
    assert J.check_catalog(spark, target).count() == 0


def linked_names(spark, target):
    """Each book's authors by name."""
    cat = catalog_io.read_catalog(spark, target)
    return rows_of_spark(cat.book_authors.join(cat.authors, "author_id").select("book_id", "author_name"))


@pytest.fixture()
def many_sort_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ids_are_the_same_each_time_they_are_computed(spark, many_sort_partitions):
    path = data_dir("sf0.01")
    for job in (LJ.build_authors, LJ.build_publishers, LJ.build_identifiers):
        first, second = job(spark, path), job(spark, path)
        assert first.exceptAll(second).count() == 0
        ids = sorted(r[0] for r in first.select(first.columns[0]).collect())
        assert ids == list(range(1, len(ids) + 1))


def test_a_run_merges_into_a_loaded_catalog(spark, many_sort_partitions):
    path = data_dir("sf0.01")
    loaded, merged = tempfile.mkdtemp(prefix="load-"), tempfile.mkdtemp(prefix="upsert-")
    LJ.catalog_load(spark, path, target=loaded)
    for target, runs in ((loaded, (1, 2)), (merged, (1, 2))):
        for run in runs:
            L.merge_run(spark, target, read_pages(spark, path), run)
    assert J.check_catalog(spark, loaded).count() == 0
    assert same_multiset(linked_names(spark, loaded), linked_names(spark, merged))


def test_a_run_merges_into_plain_tables_without_losing_a_book(spark):
    path, target = data_dir("sf0.01"), tempfile.mkdtemp(prefix="plain-")
    for name in schemas.CATALOG_TABLES:
        spark.read.parquet(f"{path}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    before = spark.read.parquet(f"{path}/books.parquet")
    L.merge_run(spark, target, read_pages(spark, path), 1)
    after = catalog_io.read_catalog(spark, target).books
    new = LJ.build_books(spark, path).select("book_id")
    assert before.join(after, "book_id", "left_anti").count() == 0
    assert after.count() == before.select("book_id").union(new).distinct().count()
