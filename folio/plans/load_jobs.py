"""Jobs over landed search pages: each reads the raw tables at a path.

Every job takes ``(spark, path, **params)``; ``path`` holds
``search_topics.parquet`` and ``api_pages.parquet``. Jobs that write take a
``target`` folder; without one they write under the cluster's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators import clean as C
from folio.operators import history as H
from folio.operators import normalize as N
from folio.operators import runs as R
from folio.plans import load as L
from folio.sources import storage
from folio.sources.catalog_io import read_books, table_path, write_tables
from folio.sources.pages import plan_pages as _plan_pages
from folio.sources.pages import read_pages, read_topics, scan_item_variants
from folio.sources.pages import scan_items as _scan_items


def _validated(spark: SparkSession, path: str, load_id: int) -> DataFrame:
    return C.validate(scan_item_variants(read_pages(spark, path), load_id))


def _kept(spark: SparkSession, path: str, load_id: int, *columns: str) -> DataFrame:
    """The run's kept books with the named columns only, so that no others are shuffled."""
    return C.dedupe(C.parse(_validated(spark, path, load_id)), list(columns))


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or storage.scratch_path(spark, name)


def _stored(spark: SparkSession, df: DataFrame, target: str, name: str) -> DataFrame:
    """Write ``df`` as the new committed version of table ``name`` under ``target``, and read it back."""
    version, _ = write_tables(spark, {}, f"{target}/{name}", extra={name: df})
    return spark.read.parquet(table_path(version, name))


def plan_pages(spark: SparkSession, path: str) -> DataFrame:
    return _plan_pages(read_topics(spark, path))


def scan_items(spark: SparkSession, path: str, load_id: int = 1) -> DataFrame:
    return _scan_items(read_pages(spark, path), load_id)


def validate_items(spark: SparkSession, path: str, load_id: int = 1, target: str | None = None) -> DataFrame:
    """Each scanned item's verdict; rejected items go to the table ``quarantine`` under ``target``.

    Items are scanned and validated once: verdicts are stored beside the
    quarantine, with the text of rejected items.
    """
    target = _target(spark, target, "validated")
    verdicts = _stored(spark, C.verdicts(_validated(spark, path, load_id)), target, "verdicts")
    _stored(spark, verdicts.where("reject_reason is not null"), target, L.QUARANTINE)
    return verdicts.select("search_ord", "start_index", "item_pos", "book_id", "reject_reason")


def parse_items(spark: SparkSession, path: str, load_id: int = 1) -> DataFrame:
    return C.parse_items(_validated(spark, path, load_id))


def dedupe_items(spark: SparkSession, path: str, load_id: int = 1) -> DataFrame:
    return C.dedupe_items(_kept(spark, path, load_id, "search_key"))


# Single tables of a load: each job writes its table under ``target`` and returns what it wrote.


def build_publishers(spark: SparkSession, path: str, load_id: int = 1, target: str | None = None) -> DataFrame:
    table = N.build_publishers(_kept(spark, path, load_id, "publisher_name"))
    return _stored(spark, table, _target(spark, target, "tables"), "publishers")


def build_authors(spark: SparkSession, path: str, load_id: int = 1, target: str | None = None) -> DataFrame:
    table = N.build_authors(_kept(spark, path, load_id, "author_list"))
    return _stored(spark, table, _target(spark, target, "tables"), "authors")


def build_categories(spark: SparkSession, path: str, load_id: int = 1, target: str | None = None) -> DataFrame:
    table = N.build_categories(_kept(spark, path, load_id, "category_list"))
    return _stored(spark, table, _target(spark, target, "tables"), "categories")


def build_books(spark: SparkSession, path: str, load_id: int = 1, target: str | None = None) -> DataFrame:
    target = _target(spark, target, "tables")
    with storage.staging(spark, target) as stage:
        kept = stage("kept", _kept(spark, path, load_id, *C.BOOK_COLUMNS, "publisher_name"))
        return _stored(spark, N.build_books(kept, N.build_publishers(kept)), target, "books")


def link_authors(spark: SparkSession, path: str, load_id: int = 1, target: str | None = None) -> DataFrame:
    target = _target(spark, target, "tables")
    with storage.staging(spark, target) as stage:
        kept = stage("kept", _kept(spark, path, load_id, "author_list"))
        return _stored(spark, N.link_authors(kept, N.build_authors(kept)), target, "book_authors")


def link_categories(spark: SparkSession, path: str, load_id: int = 1, target: str | None = None) -> DataFrame:
    target = _target(spark, target, "tables")
    with storage.staging(spark, target) as stage:
        kept = stage("kept", _kept(spark, path, load_id, "category_list"))
        return _stored(spark, N.link_categories(kept, N.build_categories(kept)), target, "book_categories")


def build_identifiers(spark: SparkSession, path: str, load_id: int = 1, target: str | None = None) -> DataFrame:
    table = N.build_identifiers(_kept(spark, path, load_id, "identifier_list"))
    return _stored(spark, table, _target(spark, target, "tables"), "industry_identifiers")


def load_report(spark: SparkSession, path: str, load_id: int = 1) -> DataFrame:
    """Items imported, duplicate and rejected per topic, from one pass over the run's pages."""
    verdicts = _validated(spark, path, load_id).select(*C.ARRIVAL, "book_id", "reject_reason")
    verdicts = _stored(spark, verdicts, storage.scratch_path(spark, "report"), "verdicts")
    kept = C.dedupe(verdicts.where("reject_reason is null").drop("reject_reason"))
    return N.load_report(read_topics(spark, path), verdicts, kept)


def reject_summary(spark: SparkSession, path: str, load_id: int = 1) -> DataFrame:
    return N.reject_summary(_validated(spark, path, load_id))


def quarantine_items(spark: SparkSession, path: str, load_id: int = 1, target: str | None = None) -> DataFrame:
    """The items that loading a run quarantines, with reason and JSON text, from the tables the load writes."""
    target = _target(spark, target, "catalog")
    L.load_catalog(spark, read_topics(spark, path), read_pages(spark, path), target, load_id)
    return L.read_load_extra(spark, target, L.QUARANTINE)


def author_name_variants(spark: SparkSession, path: str, load_id: int = 1) -> DataFrame:
    """Spellings that a load folds into one author, to review before loading."""
    return N.author_name_variants(_kept(spark, path, load_id, "author_list"))


def missing_pages(spark: SparkSession, path: str, load_id: int = 1) -> DataFrame:
    return R.missing_pages(read_topics(spark, path), read_pages(spark, path), load_id)


def topic_overlap(spark: SparkSession, path: str, load_id: int = 1) -> DataFrame:
    return R.topic_overlap(_validated(spark, path, load_id))


def price_rating_changes(spark: SparkSession, path: str, from_load: int = 1, to_load: int = 2) -> DataFrame:
    columns = [name for name, _ in R.CHANGE_COLUMNS]
    return R.price_rating_changes(_kept(spark, path, from_load, *columns), _kept(spark, path, to_load, *columns))


def _all_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_pages(spark, path).unionByName(read_pages(spark, path, "update_pages"))


def vanished_books(spark: SparkSession, path: str) -> DataFrame:
    """Books that the source no longer returns, as candidates for removal."""
    return H.vanished_books(read_pages(spark, path))


def source_fields(spark: SparkSession, path: str) -> DataFrame:
    """The fields of the source's items in each run, with their JSON types."""
    return H.source_fields(spark, _all_pages(spark, path))


def catalog_history(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Store every version that each book had over all runs, and list them with what changed."""
    target = _target(spark, target, "history")
    H.extend_history(spark, target, _all_pages(spark, path))
    return H.read_history(spark, target).select(
        "book_id", "version", "from_load", "to_load", "changed", "publisher_name", "amount_retailPrice",
        "currencyCode_retailPrice", "averageRating", "ratingsCount")


def catalog_load(spark: SparkSession, path: str, load_id: int = 1, target: str | None = None) -> DataFrame:
    """Load one run into a new catalog version; returns rows written per table."""
    target = target or storage.scratch_path(spark, "catalog")
    counts = L.load_catalog(spark, read_topics(spark, path), read_pages(spark, path), target, load_id)
    return counts


def catalog_upsert(spark: SparkSession, path: str, through_load: int = 3, target: str | None = None) -> DataFrame:
    """Merge runs 1..through_load into a stored catalog; returns each book's stored version."""
    target = target or storage.scratch_path(spark, "catalog")
    L.upsert_runs(spark, target, read_pages(spark, path), through_load)
    return L.stored_versions(spark, target)


def catalog_refresh(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Merge the runs landed in ``update_pages`` into the catalog stored at ``path``; one row per book afterwards.

    The merged catalog is written under ``target``; the one at ``path`` stays as it is.
    """
    target = _target(spark, target, "catalog")
    L.refresh_catalog(spark, target, read_pages(spark, path, "update_pages"), source=path)
    return L.book_overview(L.read_stored(spark, target, path))


def latest_versions(spark: SparkSession, path: str, through_load: int = 3) -> DataFrame:
    """Each volume's newest kept version over runs 1..through_load, without writing."""
    return L.latest_versions(read_pages(spark, path), through_load)


def read_catalog_books(spark: SparkSession, path: str) -> DataFrame:
    """The stored books table with all 24 columns, after checking all seven schemas."""
    return read_books(spark, path)
