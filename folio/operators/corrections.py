"""Corrections for searched words that no title has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.exprs import words
from folio.sources import storage

SHORTEST = 3  # characters of a word that is corrected
LONG = 6  # from here on, two edits are allowed instead of one


def _pieces(df: DataFrame, length: str) -> DataFrame:
    """``df`` once for each of the ``edits + 1`` equal pieces of a word of ``length``, with its ``start`` and ``size``."""
    df = df.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
    edge = lambda i: F.floor(i * F.col(length) / (F.col("edits") + 1)).cast("int")
    return df.withColumn("start", edge(F.col("piece")) + 1).withColumn("size", edge(F.col("piece") + 1) - edge(F.col("piece")))


def near_words(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (word, suggestion, distance) of words of ``asked`` and ``known`` that few edits turn into each other.

    A word cut into one piece more than there are edits keeps at least one piece whole, moved by no more places than
    there are edits. So words meet at equal pieces, and only those that meet are compared.
    """
    edits = F.when(F.length("word") >= LONG, 2).otherwise(1)
    a = asked.where(F.length("word") >= SHORTEST).select("word", edits.alias("edits"), F.length("word").alias("n"))
    a = a.withColumn("length", F.explode(F.sequence(F.col("n") - F.col("edits"), F.col("n") + F.col("edits"))))
    a = _pieces(a, "length").withColumn("at", F.explode(F.sequence(F.col("start") - F.col("edits"), F.col("start") + F.col("edits"))))
    a = a.where("at >= 1 and at + size - 1 <= n").select(
        "word", "edits", "length", "piece", F.expr("substring(word, at, size)").alias("text")).distinct()
    k = known.select(F.col("word").alias("suggestion"), F.length("word").alias("length"), F.explode(F.array(F.lit(1), F.lit(2))).alias("edits"))
    k = _pieces(k.where("length > edits"), "length").select(
        "suggestion", "edits", "length", "piece", F.expr("substring(suggestion, start, size)").alias("text"))
    met = a.join(k, ["edits", "length", "piece", "text"]).select("word", "suggestion", "edits").distinct()
    return met.withColumn("distance", F.levenshtein("word", "suggestion")).where("distance <= edits").drop("edits")


def search_corrections(queries: DataFrame, books: DataFrame) -> DataFrame:
    """For each searched word that no title contains, the nearest title word, if one is near enough.

    Among equally near ones the word in more titles wins, then the first in code point order. ``searches`` counts the
    distinct searches with the word.
    """
    path = storage.scratch_path(books.sparkSession, "corrections")
    titles = books.select(F.explode(F.array_distinct(words("book_title"))).alias("word"))
    titles.groupBy("word").agg(F.count(F.lit(1)).alias("books")).write.parquet(f"{path}/titles")
    titles = books.sparkSession.read.parquet(f"{path}/titles")
    asked = queries.where(F.col("mode") == "keyword").select("query_id", F.explode(F.array_distinct(words("query_text"))).alias("word"))
    asked = asked.where(F.length("word") >= SHORTEST).distinct().groupBy("word").agg(F.count(F.lit(1)).alias("searches"))
    # Part of a longer title word is known, too; the two share the first letters of the searched one.
    inner = titles.select(F.col("word").alias("whole"), F.explode(F.array_distinct(F.expr(
        f"transform(sequence(1, greatest(length(word) - {SHORTEST - 1}, 1)), i -> substring(word, i, {SHORTEST}))"))).alias("head"))
    unknown = asked.join(titles, "word", "left_anti").withColumn("head", F.substring("word", 1, SHORTEST))
    unknown = unknown.join(inner, (unknown["head"] == inner["head"]) & F.contains("whole", "word"), "left_anti").drop("head")
    unknown.write.parquet(f"{path}/unknown")
    unknown = books.sparkSession.read.parquet(f"{path}/unknown")
    near = near_words(unknown, titles).join(titles.withColumnRenamed("word", "suggestion"), "suggestion")
    best = near.groupBy("word").agg(F.min(F.struct("distance", -F.col("books"), "suggestion")).alias("best"))
    return best.join(unknown, "word").select("word", "best.suggestion", "best.distance", "searches")
