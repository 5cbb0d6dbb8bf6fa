"""Token ids of a corpus as ORC files that can be read stripe by stripe.

ORC stores integers run-length encoded, keeps the range of every column per stripe and per row group, and can add a
Bloom filter. With documents in ascending order of id, a reader that wants some ids skips nearly all stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.encoding import encoder

ROW = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
IDS_AT_ONCE = 4_000_000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, keeps_spaces: bool = True) -> None:
    """Encode column `text` of `docs` and write its ids with `end_id` behind each document, ordered by `doc_id`.

    A null text counts as empty, so its document holds `end_id` alone. Documents without an id come first. Repeated
    ids are all kept; among them the order is that of a hash of their texts. Other columns are left out. No rows
    give files without rows.

    The texts are sorted before they are encoded: they take less room in the shuffle than their ids, and Spark reads
    what it sorts by range twice, so that nothing is encoded twice.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            held: list[bytes] = []
            first = size = 0
            for i, ids in enumerate(encoder(tokenizer, keeps_spaces).encode(batch.column("text").to_pylist()), 1):
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= IDS_AT_ONCE or i == batch.num_rows:
                    lengths = np.array([len(x) // 4 for x in held])
                    offsets = np.concatenate([[0], np.cumsum(lengths)])
                    values = pa.array(np.frombuffer(b"".join(held), "<i4"), pa.int32())
                    columns = [
                        batch.column("doc_id").slice(first, len(held)),
                        pa.array(np.full(len(held), part), pa.int32()),
                        pa.array(done + offsets[:-1], pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                    done, first, size, held = done + int(offsets[-1]), i, 0, []

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, ROW)
    rows.write.option("orc.bloom.filter.columns", "doc_id").option("orc.compress", "ZSTD").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents as (doc_id, start, n_tokens, ids); `start` counts the ids of all documents before."""
    rows = spark.read.schema(ROW).orc(path)
    # One row for each file: small enough for one task however large the corpus is.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("start_in_part")).alias("start")
    return rows.join(F.broadcast(parts), "part").select("doc_id", start, "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace `ids` by `ids_crc32`, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets = ids.offsets.to_pylist()
            data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(offsets, offsets[1:], strict=False)]
            columns = [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
