"""How publishers are related through the authors they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.sources import storage
from folio.sources.catalog_io import Catalog


def publisher_ties(cat: Catalog, over: int = 1) -> DataFrame:
    """Pairs of publishers with more than ``over`` authors in common, and how many.

    Two such publishers still meet at an author when each leaves out its ``over`` most widespread ones. So no pairs are
    made for an author whom nearly every publisher has, such as ``Anonymous``; those left out are looked up afterwards,
    for the pairs found.
    """
    spark = cat.books.sparkSession
    known = cat.books.select("book_id", "publisher_id").join(cat.publishers.select("publisher_id"), "publisher_id", "left_semi")
    has = cat.book_authors.join(known, "book_id").select("publisher_id", "author_id").distinct()
    spread = has.groupBy("author_id").agg(F.count(F.lit(1)).alias("spread"))
    widest = Window.partitionBy("publisher_id").orderBy(F.desc("spread"), F.desc("author_id"))
    path = storage.scratch_path(spark, "publisher-authors")
    has.join(spread, "author_id").withColumn("place", F.row_number().over(widest)).write.parquet(path)
    has = spark.read.parquet(path)

    def side(of: DataFrame, name: str) -> DataFrame:
        return of.select("author_id", F.col("publisher_id").alias(f"publisher_{name}"))

    narrow, wide = has.where(F.col("place") > over), has.where(F.col("place") <= over)
    pair = ["publisher_a", "publisher_b"]
    met = side(narrow, "a").join(side(narrow, "b"), "author_id").where("publisher_a < publisher_b")
    met = met.groupBy(*pair).agg(F.count(F.lit(1)).alias("n"))
    path = storage.scratch_path(spark, "publisher-pairs")
    met.write.parquet(path)
    met = spark.read.parquet(path)
    # Authors left out by either publisher that both have.
    of_a = met.select(*pair).join(side(wide, "a"), "publisher_a").join(side(has, "b"), ["publisher_b", "author_id"])
    of_b = met.select(*pair).join(side(wide, "b"), "publisher_b").join(side(has, "a"), ["publisher_a", "author_id"])
    left_out = of_a.select(*pair, "author_id").union(of_b.select(*pair, "author_id")).distinct()
    shared = met.unionByName(left_out.select(*pair, F.lit(1).cast("long").alias("n"))).groupBy(*pair).agg(F.sum("n").alias("shared"))
    about = has.groupBy("publisher_id").agg(F.count(F.lit(1)).alias("authors")).join(cat.publishers, "publisher_id")
    a = about.toDF("publisher_a", "authors_a", "name_a")
    b = about.toDF("publisher_b", "authors_b", "name_b")
    return shared.where(F.col("shared") > over).join(a, "publisher_a").join(b, "publisher_b").select(
        *pair, "name_a", "name_b", "authors_a", "authors_b", "shared")


PUBLISHER_TIES_SQL = """
WITH has AS (
  SELECT DISTINCT b.publisher_id, l.author_id
  FROM book_authors l JOIN books b USING (book_id) JOIN publishers p USING (publisher_id)
),
sizes AS (SELECT publisher_id, publisher_name, COUNT(*) AS authors FROM has JOIN publishers USING (publisher_id) GROUP BY ALL),
ties AS (
  SELECT x.publisher_id AS a, y.publisher_id AS b, COUNT(*) AS shared
  FROM has x JOIN has y ON x.author_id = y.author_id AND x.publisher_id < y.publisher_id
  GROUP BY 1, 2 HAVING COUNT(*) > 1
)
SELECT a AS publisher_a, b AS publisher_b, pa.publisher_name AS name_a, pb.publisher_name AS name_b,
       pa.authors AS authors_a, pb.authors AS authors_b, shared
FROM ties JOIN sizes pa ON pa.publisher_id = a JOIN sizes pb ON pb.publisher_id = b
"""
