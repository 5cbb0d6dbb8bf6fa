"""Joining what was found out about documents back to all their rows and columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identify a document: its id, which may be missing or repeated, and a hash of its text.
KEY = ("doc_id", "text_hash")


def keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, text) of each row. Rows equal in these are one document and get the same verdict."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def with_found(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Each row of `docs` as the struct `row`, next to the columns that `found` has for its document, if any.

    The input's columns stay inside the struct, so their names cannot clash with those of `found`.
    """
    d = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("row_hash"))
    same = d["row.doc_id"].eqNullSafe(found["doc_id"]) & (d["row_hash"] == found["text_hash"])
    return d.join(found, same, "left").drop(found["doc_id"], found["text_hash"], d["row_hash"])


def unpacked(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of `docs` out of the struct `row`, with some of them changed or added."""
    kept = [changed.pop(c).alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns]
    return kept + [column.alias(name) for name, column in changed.items()]
