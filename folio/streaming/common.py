"""Shared pieces of the streaming jobs: file-stream sources and batch-versioned sinks.

Sinks write every micro-batch into its own folder ``<out>/<name>/batch=<id>``
with overwrite mode, so a batch that Spark re-runs after a failure replaces
its own earlier attempt instead of adding to it. Readers take, per key, the
row of the highest batch id: the latest state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from folio.sources import storage


def read_table_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``<folder>/<table>.parquet`` in file order.

    The table may be a directory of part files or a single file; new files
    appearing there later are picked up by the running stream.
    """
    path = f"{folder}/{table}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def batch_path(out: str, name: str, batch_id: int) -> str:
    return f"{out}/{name}/batch={batch_id}"


def write_batch(df: DataFrame, out: str, name: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a re-run of the same batch replaces them."""
    df.write.mode("overwrite").parquet(batch_path(out, name, batch_id))


def read_batches(spark: SparkSession, out: str, name: str, schema: T.StructType) -> DataFrame:
    """All batches written so far under ``<out>/<name>``, with their ``batch`` id column."""
    path = f"{out}/{name}"
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    if not storage.exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row of the highest batch id."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
