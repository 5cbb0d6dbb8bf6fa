"""Reading, writing and querying the seven-table book catalog.

A catalog lives under one root folder. Each table is a Parquet directory (or
file) named ``<table>.parquet``. Writers never touch a published catalog:
they write a fresh version folder ``<root>/v.../`` and mark it committed last,
so a reader sees either all old or all new tables. Readers take the newest
committed version, or the tables directly under the root when there is none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio import schemas
from folio.sources import storage


class Catalog:
    """The seven catalog tables as DataFrames.

    Tables are either given directly or read on first use through
    ``loader``, so a query only reads (and checks) the tables it touches.
    """

    NAMES = tuple(schemas.CATALOG_TABLES)

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame) -> None:
        unknown = set(frames) - set(self.NAMES)
        if unknown:
            raise TypeError(f"unknown catalog tables: {sorted(unknown)}")
        self._loader = loader
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name in Catalog.NAMES:
            frames = self.__dict__["_frames"]
            if name not in frames:
                loader = self.__dict__["_loader"]
                if loader is None:
                    raise AttributeError(f"catalog has no table {name}")
                frames[name] = loader(name)
            return frames[name]
        raise AttributeError(name)

    def tables(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in self.NAMES}


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root}/{name}.parquet"


def resolve_root(spark: SparkSession, root: str) -> str:
    """Folder holding the tables of the newest committed version under ``root``."""
    versions = storage.committed_versions(spark, root)
    return f"{root}/{versions[-1]}" if versions else root


def _check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table, refusing it if its stored schema differs from the declared one.

    Only the Parquet footers are inspected for the check; the declared columns
    are then selected in declared order.
    """
    schema = schema or schemas.CATALOG_TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    _check_schema(name, df.schema, schema)
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_catalog(spark: SparkSession, root: str) -> Catalog:
    """The catalog at ``root``; each table is read and checked against its schema when first used."""
    base = resolve_root(spark, root)
    return Catalog(loader=lambda name: read_table(spark, base, name))


def read_books(spark: SparkSession, root: str) -> DataFrame:
    """The books table as stored, all 24 columns, after checking all seven schemas."""
    cat = read_catalog(spark, root)
    cat.tables()
    return cat.books


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast a frame's columns to a declared schema, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


#: Tables that are looked up by one column, sorted by it.
SORTED_BY = {"books": "book_id", "book_authors": "book_id", "book_categories": "book_id", "industry_identifiers": "book_id"}


def findable(name: str, df: DataFrame) -> DataFrameWriter:
    """A writer that lets readers skip most of a table when they look for one key.

    Each file is sorted, so that the range of keys in a Parquet row group is
    narrow, and row groups carry a Bloom filter as large as their keys need.
    """
    key = SORTED_BY.get(name)
    if key is None:
        return df.write
    writer = df.sortWithinPartitions(key).write.option(f"parquet.bloom.filter.enabled#{key}", "true")
    return writer.option("parquet.bloom.filter.adaptive.enabled", "true")


def write_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    extra: dict[str, DataFrame | Callable[[str], DataFrame]] | None = None,
    fmt: str = "parquet",
) -> tuple[str, DataFrame]:
    """Write catalog tables as one new committed version under ``root``.

    Each table is conformed to its declared schema, written, and its row count
    taken from the written files. The commit marker is written last, so
    readers switch to the new version only once every table is complete.
    ``extra`` tables (quarantine, load report) are written into the same
    version before the commit, in their order; one given as a function of the
    version folder can read those before it. Returns the version folder and a
    frame of ``(table_name, row_count)``.
    """
    version = f"{root}/{storage.new_version_name()}"
    counts = []
    for name, df in tables.items():
        out = conform(df, schemas.CATALOG_TABLES[name]) if name in schemas.CATALOG_TABLES else df
        findable(name, out).mode("errorifexists").format(fmt).save(table_path(version, name))
        if name in schemas.CATALOG_TABLES:
            counts.append((name, spark.read.format(fmt).load(table_path(version, name)).count()))
    for name, df in (extra or {}).items():
        df = df(version) if callable(df) else df
        df.write.mode("errorifexists").format(fmt).save(table_path(version, name))
    storage.touch(spark, f"{version}/{storage.COMMIT_MARKER}")
    result = spark.createDataFrame(counts, "table_name string, row_count bigint")
    return version, result


def write_catalog(spark: SparkSession, cat: Catalog, root: str) -> DataFrame:
    """Store the seven tables under ``root`` as a new version that replaces the old one.

    Values, names and types are kept exactly; returns ``(table_name, row_count)``.
    """
    _, counts = write_tables(spark, cat.tables(), root)
    return counts


def catalog_sql(spark: SparkSession, cat: Catalog, text: str, args: dict | None = None) -> DataFrame:
    """Run a SQL statement over the seven catalog tables, in Spark's dialect.

    The tables go by their own names in ``text``; temporary views of the
    caller that have such a name are back afterwards. User values should be
    passed as named parameters in ``args`` rather than spliced into ``text``.
    """
    taken = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    callers = {name: spark.table(name) for name in cat.NAMES if name in taken}
    try:
        for name, df in cat.tables().items():
            df.createOrReplaceTempView(name)
        return spark.sql(text, args=args) if args else spark.sql(text)
    finally:
        for name in cat.NAMES:
            if name in callers:
                callers[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
