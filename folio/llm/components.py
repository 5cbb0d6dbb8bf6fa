"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.sources import storage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of each node in `links` (a, b); the component is its smallest node.

    In each round every node learns the smallest node next to it, and its larger neighbours are linked to that one
    instead. Links get shorter until each leads straight to the smallest node of its component. Rounds are written to
    the shared checkpoint folder.
    """
    spark = links.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        path = storage.scratch_path(spark, "components")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    def stars(links: DataFrame, both_ways: bool) -> DataFrame:
        near = links.union(links.select("b", "a")) if both_ways else links
        least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        found = near.join(least, "a")
        if both_ways:
            return found.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return found.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))

    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(ordered.distinct()), None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = stored(stars(stars(links, both_ways=True), both_ways=False).where("a > b").distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
