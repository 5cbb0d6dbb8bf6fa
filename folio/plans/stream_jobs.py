"""Streaming jobs run to the end of what has landed, returning the state they keep.

Each job streams a table at ``path`` with an ``availableNow`` trigger, keeps
its checkpoint and output under ``out`` (default: a new folder under the
shared checkpoint folder), and returns the current result read back from
that output. Pointing a job at the same ``out`` again resumes from its
checkpoint and processes only rows that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.sources import storage
from folio.streaming import catalog_stream, fetch_health, keyword_counts
from folio.streaming.common import run_to_end


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or storage.scratch_path(spark, name)


def stream_keyword_counts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "keyword-counts")
    run_to_end(keyword_counts.start(spark, path, out, f"{out}/_checkpoint"))
    return keyword_counts.current_counts(spark, out)


def stream_fetch_health(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "fetch-health")
    run_to_end(fetch_health.start(spark, path, out, f"{out}/_checkpoint"))
    return fetch_health.current_health(spark, out)


def stream_catalog_load(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "catalog-stream")
    run_to_end(catalog_stream.start(spark, path, out, f"{out}/_checkpoint"))
    return catalog_stream.current_versions(spark, out)
