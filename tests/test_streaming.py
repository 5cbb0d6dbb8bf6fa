"""Streaming jobs end where the batch definitions of the same results end."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from oracle import data_dir, diff, duck, rows_of_duck, rows_of_spark, same_multiset

from folio.plans import load_jobs as LJ
from folio.plans import stream_jobs as SJ
from folio.streaming import catalog_stream, fetch_health
from folio.streaming.common import run_to_end
from folio.streaming.fetch_health import FETCH_HEALTH_SQL
from folio.streaming.keyword_counts import HOURLY_KEYWORD_COUNTS_SQL


def land(table, folder, first, last, parts):
    """Put slices `first` to `last` of `parts` slices of a table into a folder, as files in this order."""
    os.makedirs(f"{folder}/api_pages.parquet", exist_ok=True)
    cut = [i * table.num_rows // parts for i in range(parts + 1)]
    for i in range(first, last):
        pq.write_table(table.slice(cut[i], cut[i + 1] - cut[i]), f"{folder}/api_pages.parquet/part-{i:03d}.parquet")
        time.sleep(0.05)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyword_counts_stream(spark, folder):
    path = data_dir(folder)
    got = rows_of_spark(SJ.stream_keyword_counts(spark, path, out=tempfile.mkdtemp(prefix="kc-")))
    want = rows_of_duck(duck(path), HOURLY_KEYWORD_COUNTS_SQL)
    assert same_multiset(got, want), diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fetch_health_stream(spark, folder):
    path = data_dir(folder)
    got = rows_of_spark(SJ.stream_fetch_health(spark, path, out=tempfile.mkdtemp(prefix="fh-")))
    want = rows_of_duck(duck(path), FETCH_HEALTH_SQL)
    assert same_multiset(got, want), diff(got, want)


def test_health_stream_resumes_and_reads_new_rows_only(spark):
    """Half of the pages land before a stop; afterwards each micro-batch reads and updates what it brings."""
    path, src, out = data_dir("sf0.01"), tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="fh-")
    table = pq.read_table(f"{path}/api_pages.parquet")
    read = 0
    for first, last in ((0, 3), (3, 6)):
        land(table, src, first, last, 6)
        query = fetch_health.start(spark, src, out, f"{out}/_checkpoint", max_files_per_trigger=1)
        run_to_end(query)
        batches = [p for p in query.recentProgress if p["numInputRows"]]
        assert len(batches) == last - first
        for p in batches:
            state = p["stateOperators"][0]
            assert state["numRowsUpdated"] <= p["numInputRows"] and state["numRowsTotal"] >= state["numRowsUpdated"]
            read += p["numInputRows"]
    assert read == table.num_rows
    got, want = rows_of_spark(fetch_health.current_health(spark, out)), rows_of_duck(duck(path), FETCH_HEALTH_SQL)
    assert same_multiset(got, want), diff(got, want)


def test_catalog_stream_equals_batch_merge(spark):
    path = data_dir("sf0.01")
    got = rows_of_spark(SJ.stream_catalog_load(spark, path, out=tempfile.mkdtemp(prefix="cs-")))
    want = rows_of_spark(LJ.latest_versions(spark, path))
    assert same_multiset(got, want), diff(got, want)


def test_stream_resumes_without_doubling(spark):
    path = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="kc-again-")
    first = rows_of_spark(SJ.stream_keyword_counts(spark, path, out=out))
    again = rows_of_spark(SJ.stream_keyword_counts(spark, path, out=out))
    assert same_multiset(first, again)


def test_catalog_stream_in_landing_order_batches(spark):
    """Pages arrive file by file in landing order: late copies and retries come after what they replace."""
    path = data_dir("sf0.01")
    src = tempfile.mkdtemp(prefix="landed-")
    land(pq.read_table(f"{path}/api_pages.parquet"), src, 0, 6, 6)
    out = tempfile.mkdtemp(prefix="cs-multi-")
    run_to_end(catalog_stream.start(spark, src, out, f"{out}/_checkpoint", max_files_per_trigger=1))
    got = rows_of_spark(catalog_stream.current_versions(spark, out))
    want = rows_of_spark(LJ.latest_versions(spark, path))
    assert same_multiset(got, want), diff(got, want)
