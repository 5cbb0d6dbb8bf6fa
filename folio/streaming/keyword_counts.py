"""Hourly search counts per keyword, kept current while the search log streams in.

Each micro-batch stores its searches by day, then counts again the hours and
keywords it touched from all stored searches of those days. A search counts
however late it arrives, and copies of a logged search, in one batch or in
several, count once. The latest written value of an hour is its count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from folio import schemas
from folio.functions.exprs import keyword_of
from folio.streaming.common import batch_path, latest_per_key, read_batches, read_table_stream, write_batch

RESULT = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("searches", T.LongType()),
])


SEARCH = T.StructType([
    T.StructField("query_id", T.LongType()), T.StructField("hour", T.TimestampType()),
    T.StructField("keyword", T.StringType()), T.StructField("day", T.IntegerType()),
])


def searches_of(log: DataFrame) -> DataFrame:
    """Logged searches with a keyword, each once, with their UTC hour and day."""
    seconds = F.unix_seconds("asked_at")
    return log.select(
        "query_id", F.timestamp_seconds(F.floor(seconds / 3600) * 3600).alias("hour"),
        keyword_of("query_text").alias("keyword"), F.floor(seconds / 86400).cast("int").alias("day"),
    ).where(F.col("keyword").isNotNull()).distinct()


def start(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over ``<source>/keyword_queries.parquet``; results go under ``out``."""
    log = read_table_stream(
        spark, source, "keyword_queries", schemas.KEYWORD_QUERIES, max_files_per_trigger=max_files_per_trigger
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        own = batch_path(out, "searches", batch_id)
        searches_of(batch).write.mode("overwrite").partitionBy("day").parquet(own)
        stored = read_batches(batch.sparkSession, out, "searches", SEARCH)
        new = stored.where(F.col("batch") == batch_id)
        days = [r.day for r in new.select("day").distinct().collect()]
        touched = new.select("hour", "keyword").distinct()
        counts = (
            stored.where(F.col("day").isin(days)).join(touched, ["hour", "keyword"], "left_semi")
            .groupBy("hour", "keyword").agg(F.count_distinct("query_id").alias("searches"))
        )
        write_batch(counts, out, "counts", batch_id)

    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of every (hour, keyword) written so far."""
    return latest_per_key(read_batches(spark, out, "counts", RESULT), ["hour", "keyword"])


HOURLY_KEYWORD_COUNTS_SQL = """
WITH once AS (SELECT DISTINCT query_id, asked_at, query_text FROM keyword_queries),
k AS (
  SELECT query_id, date_trunc('hour', asked_at) AS hour,
         lower(regexp_replace(query_text, '^\\s+|\\s+$', '', 'g')) AS keyword
  FROM once WHERE query_text IS NOT NULL
)
SELECT CAST(hour AS TIMESTAMP) AS hour, keyword, COUNT(DISTINCT query_id) AS searches
FROM k WHERE keyword <> '' GROUP BY 1, 2
"""
