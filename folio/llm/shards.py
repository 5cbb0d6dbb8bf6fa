"""Assign documents to shards by jump consistent hashing.

The shard follows from the key and the number of shards alone, with no table of the ring. When a shard is added,
each document stays or moves to the new shard; none moves between old ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard, from 0 on, of each 64-bit key.

    A key jumps ahead from shard to shard, drawing each next jump from its own generator, until it would land past
    the last shard. With fewer shards it makes the same jumps and just stops earlier.
    """
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(keys), np.int64)
    ahead = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[ahead[moving] < n_shards]
    return shard


def shard_of(key: Column, n_shards: int) -> Column:
    """The shard of a key of any type. Null is a key like any other."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), n_shards), dtype="int32")

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, n_shards: int, slices: int = 1024) -> DataFrame:
    """Give every document of `docs` (`doc_id`, `text`) a shard and a slot, its gapless place there from 0 on.

    Returns doc_id, size (bytes of the text and of the id), text_crc32, shard, grown_shard (with one shard more) and
    slot. A null text has no bytes. Documents without an id share one shard; rows that are equal take slots next to
    each other. Other columns are left out.

    No task orders a whole shard: each shard is split by a hash into `slices`, which are numbered on their own and
    then moved up by the sizes of those before. Equal rows are counted before the shuffle and dealt out after it.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.withColumns({"shard": shard_of(F.col("doc_id"), n_shards), "grown_shard": shard_of(F.col("doc_id"), n_shards + 1)})
    rows = rows.withColumn("slice", F.pmod(F.xxhash64(F.lit("slice"), "doc_id", "text_crc32"), F.lit(slices)).cast("int"))
    rows = rows.groupBy("shard", "slice", "doc_id", "size", "text_crc32", "grown_shard").agg(F.count(F.lit(1)).alias("n"))

    # At most n_shards * slices rows, however many documents there are.
    sizes = rows.groupBy("shard", "slice").agg(F.sum("n").alias("in_slice"))
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", "slice", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("before"))

    here = Window.partitionBy("shard", "slice").orderBy("doc_id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("n").over(here), F.lit(0))).join(F.broadcast(sizes), ["shard", "slice"])
    first = F.col("before") + F.col("start")
    slot = F.explode(F.sequence(first, first + F.col("n") - 1)).alias("slot")
    return rows.select("doc_id", "size", "text_crc32", "shard", "grown_shard", slot)
