"""Dimension tables, bridges and identifiers built from the kept books of a load run.

Names are grouped under the catalog's collation (case and accents ignored),
each group keeps the spelling of its earliest occurrence, and surrogate ids
rise in the order of those earliest occurrences. They are exact ranks, so a
recomputed dimension has the same ids. No step ranks all names in one task:
rows are ranked within buckets of their order, and moved up by the sizes of
the buckets before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio import schemas as S
from folio.functions.exprs import collated
from folio.operators.clean import ARRIVAL


def assign_ids(df: DataFrame, order: list[str], name: str, bucket: Column) -> DataFrame:
    """Add ``name``, the rank from 1 on of each row in ``order`` (unique keys).

    ``bucket`` divides the rows into many groups and never falls along ``order``.
    """
    rows = df.withColumn("_bucket", bucket)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    here = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return rows.withColumn("_here", here).join(sizes, "_bucket").withColumn(
        name, F.col("_before") + F.col("_here")
    ).drop("_bucket", "_here", "_before")


def occurrences(kept: DataFrame, list_col: str, skip_empty: bool) -> DataFrame:
    """One row per list element of each kept book, with its position and arrival key."""
    occ = kept.select("book_id", *ARRIVAL, F.posexplode(list_col).alias("list_pos", "name"))
    occ = occ.where(F.length("name") <= S.MAX_NAME)
    return occ.where(F.col("name") != "") if skip_empty else occ


def page_bucket() -> Column:
    """A bucket of first occurrences: up to a hundred neighbouring pages of a topic, so that a deep topic is divided."""
    return F.struct("first.search_ord", F.floor(F.col("first.start_index") / (100 * S.PAGE_SIZE)))


def _dimension(occ: DataFrame, id_col: str, name_col: str, order_cols: list[str]) -> DataFrame:
    first = F.min(F.struct(*order_cols, F.col("name"))).alias("first")
    groups = occ.groupBy(collated("name").alias("_k")).agg(first)
    ordered = groups.select(F.col("first"), F.col("first.name").alias(name_col))
    return assign_ids(ordered, ["first"], id_col, page_bucket()).select(id_col, name_col)


def one_per_name(dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """The row with the smallest id for each name, for stored tables that hold a name in several spellings."""
    first = F.min(F.struct(id_col, name_col)).alias("_row")
    return dim.groupBy(collated(name_col).alias("_k")).agg(first).select("_row.*")


def publisher_occurrences(kept: DataFrame) -> DataFrame:
    return kept.select("book_id", *ARRIVAL, F.col("publisher_name").alias("name")).where(
        F.length("name") <= S.MAX_NAME
    )


def build_publishers(kept: DataFrame) -> DataFrame:
    """One row per distinct publisher name of the kept books (``Unknown`` included)."""
    return _dimension(publisher_occurrences(kept), "publisher_id", "publisher_name", ARRIVAL)


def build_authors(kept: DataFrame) -> DataFrame:
    """One row per distinct non-empty author name of the kept books."""
    occ = occurrences(kept, "author_list", skip_empty=True)
    return _dimension(occ, "author_id", "author_name", ARRIVAL + ["list_pos"])


def build_categories(kept: DataFrame) -> DataFrame:
    """One row per distinct category name of the kept books; the empty name is a category."""
    occ = occurrences(kept, "category_list", skip_empty=False)
    return _dimension(occ, "category_id", "category_name", ARRIVAL + ["list_pos"])


FREQUENT = 100  # names that are looked up without moving their rows


def with_ids(rows: DataFrame, dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Add the id and spelling that ``dim`` has for each row's ``name``; NULL where it has none.

    One name, such as ``Unknown``, can stand on a large part of all rows. A
    frequent-item sketch finds up to ``FREQUENT`` such names. Their rows get
    their ids from a broadcast of that many, and only the others are shuffled
    to meet the whole dimension.
    """
    top = rows.agg(F.expr(f"approx_top_k(name, {FREQUENT}, {100 * FREQUENT})").alias("top"))
    names = top.select(F.inline("top")).select(collated("item").alias("_k")).distinct()
    dim = dim.select(collated(name_col).alias("_k"), id_col, name_col)
    met = rows.join(F.broadcast(dim.join(F.broadcast(names), "_k", "left_semi")), collated(rows["name"]) == F.col("_k"), "left").drop("_k")
    others = met.where(F.col(id_col).isNull()).drop(id_col, name_col)
    others = others.join(dim, collated(others["name"]) == dim["_k"], "left").drop("_k")
    return met.where(F.col(id_col).isNotNull()).unionByName(others)


def build_books(kept: DataFrame, publishers: DataFrame) -> DataFrame:
    """The books table: each kept book with the id of its publisher's name group.

    A name over the length limit has no group and leaves ``publisher_id`` NULL.
    """
    rows = kept.drop("publisher_id").withColumnRenamed("publisher_name", "name")
    return with_ids(rows, publishers, "publisher_id", "publisher_name").select(*[f.name for f in S.BOOKS.fields])


def _links(occ: DataFrame, dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    joined = with_ids(occ.select("book_id", "name"), dim, id_col, name_col).where(F.col(id_col).isNotNull())
    return joined.select("book_id", id_col, name_col).dropDuplicates(["book_id", id_col])


def link_authors(kept: DataFrame, authors: DataFrame) -> DataFrame:
    """One row per kept book and distinct author, with the dimension's spelling."""
    return _links(occurrences(kept, "author_list", skip_empty=True), authors, "author_id", "author_name")


def link_categories(kept: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per kept book and distinct category, with the dimension's spelling."""
    return _links(
        occurrences(kept, "category_list", skip_empty=False), categories, "category_id", "category_name"
    )


def identifier_rows(kept: DataFrame) -> DataFrame:
    """Identifier occurrences of the kept books with their position in the list."""
    occ = kept.select("book_id", F.posexplode("identifier_list").alias("pos", "ident"))
    return occ.select("book_id", "pos", "ident.identifier_type", "ident.identifier_value")


def build_identifiers(kept: DataFrame) -> DataFrame:
    """One row per identifier occurrence of the kept books, repeats kept."""
    return assign_ids(
        identifier_rows(kept), ["book_id", "pos"], "identifier_id", F.substring("book_id", 1, 2)
    ).select(
        "identifier_id", "book_id", "identifier_type", "identifier_value"
    )


def author_name_variants(kept: DataFrame) -> DataFrame:
    """Every spelling of the authors that occur in several, with the books that use it.

    ``author_name`` is the spelling that the author dimension keeps.
    """
    order = ARRIVAL + ["list_pos"]
    per_book = occurrences(kept, "author_list", skip_empty=True).groupBy("name", "book_id").agg(
        F.min(F.struct(*order)).alias("first"))
    spellings = per_book.groupBy("name").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("books"))
    spellings = spellings.withColumn("_k", collated("name"))
    authors = spellings.groupBy("_k").agg(
        F.min(F.struct("first", "name")).alias("kept"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") > 1)
    return spellings.join(authors, "_k").select(
        F.col("kept.name").alias("author_name"), F.col("name").alias("spelling"), "books")


def load_report(topics: DataFrame, validated: DataFrame, kept: DataFrame) -> DataFrame:
    """Per topic: items imported, duplicates of kept volumes, and rejected items.

    Topics without items get zeros. Per-topic counts are aggregated before the
    join to the topic list, so the join sees one row per topic.
    """
    per_item = validated.groupBy("search_ord").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("_valid"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    imported = kept.groupBy("search_ord").agg(F.count(F.lit(1)).alias("imported"))
    counts = per_item.join(imported, "search_ord", "full")
    out = topics.select("search_ord", "search_key").join(counts, "search_ord", "left")
    imp = F.coalesce(F.col("imported"), F.lit(0)).cast("bigint")
    return out.select(
        "search_ord", "search_key",
        imp.alias("imported"),
        (F.coalesce(F.col("_valid"), F.lit(0)) - imp).cast("bigint").alias("duplicates"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
    )


def reject_summary(validated: DataFrame) -> DataFrame:
    """Rejected items per topic and reason, with the distinct volume ids among them."""
    return (
        validated.where(F.col("reject_reason").isNotNull())
        .groupBy("search_ord", "search_key", "reject_reason")
        .agg(F.count(F.lit(1)).alias("items"), F.count_distinct("book_id").alias("distinct_ids"))
    )
