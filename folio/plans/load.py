"""Loading landed search pages into the catalog.

A load run goes: landed pages -> effective copy per page -> items -> validated
items -> parsed valid items -> first valid copy per volume ("kept books") ->
dimensions, books, bridges and identifiers. The pure steps live in
:mod:`folio.operators.clean` and :mod:`folio.operators.normalize`; this
module chains them, and :func:`load_catalog` writes the result as one new
committed catalog version with its quarantine and load report.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from folio import schemas as S
from folio.functions.exprs import collated
from folio.operators import clean as C
from folio.operators import normalize as N
from folio.sources import storage
from folio.sources.catalog_io import Catalog, read_table, resolve_root, table_path, write_tables
from folio.sources.pages import scan_item_variants


@dataclass(frozen=True)
class LoadRun:
    """The lazily computed stages of one load run."""

    load_id: int
    validated: DataFrame
    kept: DataFrame

    @property
    def publishers(self) -> DataFrame:
        return N.build_publishers(self.kept)

    @property
    def authors(self) -> DataFrame:
        return N.build_authors(self.kept)

    @property
    def categories(self) -> DataFrame:
        return N.build_categories(self.kept)


def prepare_run(pages: DataFrame, load_id: int) -> LoadRun:
    validated = C.validate(scan_item_variants(pages, load_id))
    kept = C.dedupe(C.parse(validated))
    return LoadRun(load_id, validated, kept)


def written_run(
    stage: Callable[[str, DataFrame], DataFrame], pages: DataFrame, load_id: int, seen: Observation | None = None
) -> LoadRun:
    """A run whose settled items and kept books are written with ``stage``.

    Each page is parsed once, and its items are stored as book columns; only
    rejected items keep their text. ``seen`` counts all and rejected items.
    """
    items = C.settle(scan_item_variants(pages, load_id))
    if seen is not None:
        rejected = F.count_if(F.col("reject_reason").isNotNull())
        items = items.observe(seen, F.count(F.lit(1)).alias("items"), rejected.alias("rejected"))
    settled = stage("items", items)
    return LoadRun(load_id, settled, stage("kept", C.dedupe(C.accepted(settled))))


def catalog_tables(run: LoadRun, publishers=None, authors=None, categories=None) -> dict[str, DataFrame]:
    """The seven tables of a run, given (possibly already written) dimensions."""
    publishers = publishers if publishers is not None else run.publishers
    authors = authors if authors is not None else run.authors
    categories = categories if categories is not None else run.categories
    return {
        "publishers": publishers,
        "authors": authors,
        "categories": categories,
        "books": N.build_books(run.kept, publishers),
        "book_authors": N.link_authors(run.kept, authors).select("book_id", "author_id"),
        "book_categories": N.link_categories(run.kept, categories).select("book_id", "category_id"),
        "industry_identifiers": N.build_identifiers(run.kept),
    }


def load_catalog(
    spark: SparkSession, topics: DataFrame, pages: DataFrame, target: str, load_id: int = 1
) -> DataFrame:
    """Full load of one run into a new committed catalog version under ``target``.

    Settled items, kept books and dimensions are staged, so the seven
    tables, the quarantine and the report are all computed from the same
    written inputs and an executor loss recomputes only one stage.
    Readers switch to the new version when its commit marker appears; a
    stopped attempt leaves an uncommitted folder that readers ignore, so a
    rerun simply starts a fresh attempt. All items and rejected ones are
    counted while they are first written, for the table ``load_totals``.
    Returns ``(table_name, row_count)``.
    """
    seen = Observation()
    with storage.staging(spark, target) as stage:
        run = written_run(stage, pages, load_id, seen)
        tables = catalog_tables(
            run, stage("publishers", run.publishers), stage("authors", run.authors), stage("categories", run.categories)
        )
        extra = {
            QUARANTINE: C.rejected(run.validated),
            "load_report": N.load_report(topics, run.validated, run.kept),
            TOTALS: spark.createDataFrame([(load_id, seen.get["items"], seen.get["rejected"])], "load_id int, items long, rejected long"),
            VERSIONS: run.kept.select("book_id", F.lit(load_id).cast("int").alias("load_id")),
            RUNS: spark.createDataFrame([(load_id,)], "load_id int"),
        }
        _, counts = write_tables(spark, tables, target, extra=extra)
    return counts


def read_load_extra(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Quarantine or load report of the newest committed load under ``target``."""
    versions = storage.committed_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no committed catalog under {target}")
    return spark.read.parquet(table_path(f"{target}/{versions[-1]}", name))


# Merging later runs into a stored catalog.

VERSIONS = "book_versions"
RUNS = "applied_runs"
QUARANTINE = "quarantine"
TOTALS = "load_totals"
QUARANTINE_SCHEMA = (
    "load_id int, search_ord bigint, search_key string, start_index int, item_pos int, "
    "book_id string, reject_reason string, item string"
)


def _next_ids(new: DataFrame, existing: DataFrame, id_col: str, order: list[str], bucket: Column) -> DataFrame:
    """Ids for new dimension rows, above every existing id, rising with ``order``."""
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_top")).scalar()
    ranked = N.assign_ids(new, order, "_rank", bucket)
    return ranked.withColumn(id_col, F.col("_rank") + top).drop("_rank")


def _merge_dimension(existing: DataFrame, occ: DataFrame, id_col: str, name_col: str, order: list[str]) -> DataFrame:
    """Existing rows kept as they are; names new under the collation appended with new ids."""
    first = F.min(F.struct(*order, F.col("name"))).alias("first")
    groups = occ.groupBy(collated("name").alias("_k")).agg(first)
    known = existing.select(collated(name_col).alias("_k"))
    fresh = groups.join(known, "_k", "left_anti").select("first", F.col("first.name").alias(name_col))
    added = _next_ids(fresh, existing, id_col, ["first"], N.page_bucket()).select(id_col, name_col)
    return existing.select(id_col, name_col).unionByName(added)


@dataclass(frozen=True)
class Stored:
    """A stored catalog, the run each book came from, the runs applied so far, and what they rejected."""

    catalog: Catalog
    versions: DataFrame
    runs: DataFrame
    quarantine: DataFrame


def read_stored(spark: SparkSession, root: str, source: str | None = None) -> Stored:
    """What is stored at ``root``, else at ``source``, else nothing (all empty).

    A catalog stored without a record of runs has books of no known run.
    """
    def extra(base: str, name: str, schema: str) -> DataFrame:
        path = table_path(base, name)
        return spark.read.parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)

    for place in [root] + ([source] if source else []):
        base = resolve_root(spark, place)
        if not storage.exists(spark, table_path(base, "books")):
            continue
        cat = Catalog(loader=lambda name, at=base: read_table(spark, at, name))
        if storage.exists(spark, table_path(base, VERSIONS)):
            versions = spark.read.parquet(table_path(base, VERSIONS))
        else:
            versions = cat.books.select("book_id", F.lit(None).cast("int").alias("load_id"))
        return Stored(cat, versions, extra(base, RUNS, "load_id int"), extra(base, QUARANTINE, QUARANTINE_SCHEMA))
    empty = {name: spark.createDataFrame([], schema) for name, schema in S.CATALOG_TABLES.items()}
    return Stored(
        Catalog(**empty), spark.createDataFrame([], "book_id string, load_id int"),
        spark.createDataFrame([], "load_id int"), spark.createDataFrame([], QUARANTINE_SCHEMA),
    )


def merge_books(
    spark: SparkSession, root: str, old: Stored, kept: DataFrame, replaced: DataFrame,
    runs: DataFrame, quarantine: DataFrame,
) -> DataFrame:
    """Write a new committed version: ``old`` without the ``replaced`` volumes, plus the ``kept`` books.

    ``kept`` and ``replaced`` are written tables, as they are read many times.
    Dimension rows keep their ids and spelling; new names get new, higher ids.
    Returns the new row counts.
    """
    cur, order = old.catalog, C.ARRIVAL + ["list_pos"]
    with storage.staging(spark, root) as stage:
        pubs = stage("publishers", _merge_dimension(
            cur.publishers, N.publisher_occurrences(kept).withColumn("list_pos", F.lit(0)),
            "publisher_id", "publisher_name", order))
        auths = stage("authors", _merge_dimension(
            cur.authors, N.occurrences(kept, "author_list", skip_empty=True), "author_id", "author_name", order))
        cats = stage("categories", _merge_dimension(
            cur.categories, N.occurrences(kept, "category_list", skip_empty=False),
            "category_id", "category_name", order))
        idents = _next_ids(
            N.identifier_rows(kept), cur.industry_identifiers, "identifier_id", ["book_id", "pos"],
            F.substring("book_id", 1, 2),
        ).select("identifier_id", "book_id", "identifier_type", "identifier_value")
        ids = replaced.select("book_id")

        def merged(stored: DataFrame, new: DataFrame) -> DataFrame:
            return stored.join(ids, "book_id", "left_anti").unionByName(new)

        authors = N.one_per_name(auths, "author_id", "author_name")
        categories = N.one_per_name(cats, "category_id", "category_name")
        tables = {
            "publishers": pubs,
            "authors": auths,
            "categories": cats,
            "books": merged(
                cur.books, N.build_books(kept, N.one_per_name(pubs, "publisher_id", "publisher_name"))),
            "book_authors": merged(cur.book_authors, N.link_authors(kept, authors).select("book_id", "author_id")),
            "book_categories": merged(
                cur.book_categories, N.link_categories(kept, categories).select("book_id", "category_id")),
            "industry_identifiers": merged(cur.industry_identifiers, idents),
        }
        extra = {
            VERSIONS: merged(old.versions, kept.select("book_id", F.col("load_id").cast("int").alias("load_id"))),
            RUNS: runs,
            QUARANTINE: quarantine,
        }
        _, counts = write_tables(spark, tables, root, extra=extra)
    return counts


def merge_run(
    spark: SparkSession, root: str, pages: DataFrame, load_id: int, source: str | None = None
) -> DataFrame:
    """Apply one load run to the catalog at ``root`` as a new committed version.

    The catalog may come from a load, from earlier merges, or be stored as
    plain tables. While ``root`` holds none, the run is applied to the catalog
    at ``source``, which stays as it is; without that, the run starts a new
    one. A volume kept by the run replaces its stored version, with its links
    and identifiers; other volumes keep theirs. A run already applied is
    skipped, so applying it again changes nothing. Returns the new row counts.
    """
    old = read_stored(spark, root, source)
    if old.runs.where(F.col("load_id") == load_id).limit(1).count() > 0:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    with storage.staging(spark, root) as stage:
        run = written_run(stage, pages, load_id)
        return merge_books(
            spark, root, old, run.kept, run.kept,
            runs=old.runs.unionByName(spark.createDataFrame([(load_id,)], "load_id int")),
            quarantine=old.quarantine.unionByName(C.rejected(run.validated)),
        )


def upsert_runs(spark: SparkSession, root: str, pages: DataFrame, through_load: int = 3) -> None:
    """Apply runs 1 to ``through_load`` to the catalog at ``root``, in order."""
    for load_id in range(1, through_load + 1):
        merge_run(spark, root, pages, load_id)


def refresh_catalog(spark: SparkSession, root: str, pages: DataFrame, source: str | None = None) -> None:
    """Apply every run found in ``pages`` to the catalog at ``root``, oldest first."""
    for row in pages.select("load_id").distinct().orderBy("load_id").collect():
        merge_run(spark, root, pages, row.load_id, source)


VERSION_COLUMNS = [
    "book_id", "load_id", "search_key", "amount_retailPrice", "currencyCode_retailPrice",
    "averageRating", "ratingsCount",
]


def stored_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each stored book with the run its version came from."""
    old = read_stored(spark, root)
    return old.catalog.books.join(old.versions, "book_id").select(*VERSION_COLUMNS)


def book_overview(stored: Stored) -> DataFrame:
    """One row per stored book: its run, price, publisher, author and category names, and identifier count."""
    cat = stored.catalog

    def linked(links: DataFrame, dim: DataFrame, id_col: str, name_col: str, out: str) -> DataFrame:
        named = links.join(dim, id_col).groupBy("book_id")
        return named.agg(F.array_sort(F.collect_set(name_col)).alias(out))

    none = F.array().cast("array<string>")
    return (
        cat.books.join(stored.versions, "book_id")
        .join(cat.publishers, "publisher_id", "left")
        .join(linked(cat.book_authors, cat.authors, "author_id", "author_name", "author_names"), "book_id", "left")
        .join(linked(cat.book_categories, cat.categories, "category_id", "category_name", "category_names"),
              "book_id", "left")
        .join(cat.industry_identifiers.groupBy("book_id").agg(F.count(F.lit(1)).alias("identifiers")), "book_id", "left")
        .select(
            "book_id", "load_id", "book_title", "amount_retailPrice", "publisher_name",
            F.coalesce("author_names", none).alias("author_names"),
            F.coalesce("category_names", none).alias("category_names"),
            F.coalesce("identifiers", F.lit(0)).cast("bigint").alias("identifiers"),
        )
    )


def latest_versions(pages: DataFrame, through_load: int = 3) -> DataFrame:
    """Per volume, its version from the latest of runs 1..through_load that kept it.

    Computed in one pass over all runs: each run's kept books are built as a
    load builds them, and a ``max`` over ``(load_id, row)`` picks the newest.
    """
    payload = [c for c in VERSION_COLUMNS if c != "load_id"]
    runs = [
        C.dedupe(C.parse(C.validate(scan_item_variants(pages, r))), payload).select(
            F.lit(r).cast("int").alias("load_id"), *payload
        )
        for r in range(1, through_load + 1)
    ]
    newest = reduce(DataFrame.unionByName, runs).groupBy("book_id").agg(
        F.max(F.struct("load_id", *VERSION_COLUMNS[2:])).alias("w"))
    return newest.select("book_id", *[F.col(f"w.{c}").alias(c) for c in VERSION_COLUMNS[1:]])
