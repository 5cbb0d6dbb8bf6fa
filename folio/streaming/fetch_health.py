"""Fetch health per topic and run, kept current as landed pages stream in.

Spark's state store keeps the distinct attempts of every page, without their
bodies. A micro-batch reads its own rows only, updates the pages they belong
to, and writes these pages' new counts. Copies of an attempt count once
whenever they land, since a set holds them, and a late attempt changes its
page's counts when it arrives. Topics are summed up from pages on reading, so
a topic with very many pages is no single key of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from folio import schemas
from folio.sources.pages import accept_repeated_keys, parsed_object
from folio.streaming.common import latest_per_key, read_batches, read_table_stream, write_batch

PAGE = ["load_id", "search_ord", "start_index"]

PAGE_HEALTH = T.StructType([
    T.StructField("load_id", T.IntegerType()), T.StructField("search_ord", T.LongType()),
    T.StructField("start_index", T.IntegerType()), T.StructField("search_key", T.StringType()),
    T.StructField("attempts", T.LongType()), T.StructField("failures", T.LongType()),
    T.StructField("usable", T.BooleanType()), T.StructField("items", T.LongType()),
    T.StructField("last_fetched_at", T.TimestampType()),
])


def attempts_of(pages: DataFrame) -> DataFrame:
    """Each landed attempt with its failure flag, usability and item count instead of its body."""
    doc = parsed_object(F.col("body"))
    usable = (F.col("http_status") == 200) & doc.isNotNull()
    items = F.size(F.try_variant_get(doc, "$.items", "array<variant>"))
    return pages.select(
        *PAGE, "search_key", "fetched_at", "fetch_id",
        ((F.col("http_status") != 200) | F.col("body").isNull()).alias("failed"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
        F.when(usable, F.greatest(F.coalesce(items, F.lit(0)), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_items"),
    )


def page_health(attempts: DataFrame) -> DataFrame:
    """Health per page; on a stream, the set of each page's attempts is the state that is kept.

    A page's items are those of its latest usable attempt.
    """
    attempt = F.struct("fetched_at", "fetch_id", "failed", "usable", "n_items")
    pages = attempts.groupBy(*PAGE).agg(F.min("search_key").alias("search_key"), F.collect_set(attempt).alias("tries"))
    best = F.array_max(F.filter("tries", lambda t: t["usable"]))
    return pages.select(
        *PAGE, "search_key", F.size("tries").cast("bigint").alias("attempts"),
        F.size(F.filter("tries", lambda t: t["failed"])).cast("bigint").alias("failures"),
        best.isNotNull().alias("usable"), F.coalesce(best["n_items"], F.lit(0)).alias("items"),
        F.array_max("tries")["fetched_at"].alias("last_fetched_at"),
    )


def topic_health(pages: DataFrame) -> DataFrame:
    """Health per (load_id, search_ord) from its pages."""
    return pages.groupBy("load_id", "search_ord").agg(
        F.min("search_key").alias("search_key"), F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"),
        F.count_if("usable").alias("pages_ok"), F.sum("items").alias("items"), F.max("last_fetched_at").alias("last_fetched_at"),
    )


def start(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over ``<source>/api_pages.parquet``; results go under ``out``."""
    accept_repeated_keys(spark)
    pages = read_table_stream(
        spark, source, "api_pages", schemas.API_PAGES, max_files_per_trigger=max_files_per_trigger
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, "page_health", batch_id)

    writer = page_health(attempts_of(pages)).writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_health(spark: SparkSession, out: str) -> DataFrame:
    """Health of every (load_id, search_ord), from the latest counts of its pages."""
    return topic_health(latest_per_key(read_batches(spark, out, "page_health", PAGE_HEALTH), PAGE))


FETCH_HEALTH_SQL = """
WITH a AS (
  SELECT DISTINCT fetch_id, load_id, search_ord, search_key, start_index, fetched_at, http_status, body FROM api_pages
),
u AS (
  SELECT *, (http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT') AS usable
  FROM a
),
best AS (
  SELECT load_id, search_ord, start_index,
         arg_max(CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_array_length(body, '$.items') ELSE 0 END,
                 (fetched_at, fetch_id)) AS n_items
  FROM u WHERE usable GROUP BY 1, 2, 3
),
ok AS (SELECT load_id, search_ord, COUNT(*) AS pages_ok, SUM(n_items) AS items FROM best GROUP BY 1, 2)
SELECT a.load_id, a.search_ord, MIN(a.search_key) AS search_key, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE a.http_status <> 200 OR a.body IS NULL) AS failures,
       COALESCE(MAX(ok.pages_ok), 0) AS pages_ok, CAST(COALESCE(MAX(ok.items), 0) AS BIGINT) AS items,
       MAX(a.fetched_at) AS last_fetched_at
FROM a LEFT JOIN ok ON a.load_id = ok.load_id AND a.search_ord = ok.search_ord
GROUP BY 1, 2
"""
