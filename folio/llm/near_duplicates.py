"""Groups of documents whose sets of five-word shingles are nearly the same.

Jaccard distance is a metric, so pivots divide a space of sets: each set belongs to the nearest pivot, and by the
triangle inequality only sets near a border must also be compared on its other side. Between unrelated texts, however,
all distances are 1, and no pivot tells them apart. The first division therefore comes from MinHash: sets that agree in
all six values of one of 50 bands share a region, and so do regions with a common set. Sets at the least similarity,
0.8, are missed with a chance of 3 in 10 million. Inside regions the join is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.components import connected_components
from folio.llm.hashing import hash_parts, mixed
from folio.sources import storage

WORDS = 5
BANDS, ROWS = 50, 6
PERCENT = 80  # least similarity of a link
_FACTORS = np.random.default_rng(23).integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(29).integers(0, 2**32, BANDS * ROWS, np.uint32)
_JOIN = np.random.default_rng(31).integers(0, 2**63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """The distinct hashes of all runs of five words, ascending; of a shorter text, the hash of all its words.

    Words end at ASCII white space; A to Z are lower-cased.
    """
    data = b" ".join(text.encode().lower().split())
    if not data:
        return np.empty(0, np.uint64)
    data = np.frombuffer(data, np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
    n = max(len(starts) - WORDS + 1, 1)
    return np.unique(hash_parts(data, starts[:n], ends[-n:]))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of MinHash values."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 1000):
        values = np.multiply.outer(_FACTORS, short[i : i + 1000])
        values += _SHIFTS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    keys = (least.reshape(BANDS, ROWS).astype(np.uint64) * _JOIN).sum(1)
    return mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _described(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_hash, set_check, bands) of each document; equal sets have equal hashes."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                s = shingles(text or "")
                found.append((len(s), *(int(x.sum().view(np.int64)) for x in (s, mixed(s))), band_keys(s) if len(s) else None))
            out = pd.DataFrame(found, columns=["n_shingles", "set_hash", "set_check", "bands"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    # Ids travel as text: next to a null, pandas would round large integers.
    schema = "doc_id string, n_shingles long, set_hash long, set_check long, bands array<long>"
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(describe, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


class Region:
    """An exact join of the sets of one region, which keeps the smallest linked set as the label of each."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times[token] > 1
        owner, token = owner[shared], token[shared]
        self.owners = owner[np.argsort(token, kind="stable")]  # by shingle
        self.ends = np.cumsum(np.bincount(token, minlength=len(times)))
        self.tokens = np.split(token, np.cumsum(np.bincount(owner, minlength=len(sets)))[:-1])
        self.labels = np.arange(len(sets))

    def overlaps(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """How many shingles set i shares with each set, and how many it has together with it."""
        lists = [self.owners[self.ends[t - 1] if t else 0 : self.ends[t]] for t in self.tokens[i]]
        both = np.bincount(np.concatenate(lists), minlength=len(self.sizes)) if lists else np.zeros(len(self.sizes), int)
        return both, self.sizes[i] + self.sizes - both

    def link(self, i: int, others: np.ndarray) -> None:
        both, either = self.overlaps(i)
        linked = others[100 * both[others] >= PERCENT * either[others]]
        for label in np.unique(self.labels[linked]):
            if label != self.labels[i]:
                low, high = sorted((label, self.labels[i]))
                self.labels[self.labels == high] = low

    def join(self, members: np.ndarray, direct: int = 100, n_pivots: int = 8) -> None:
        """Link all similar pairs of members: by pivots while these divide them, then one by one."""
        reach = 2 * (1 - PERCENT / 100) + 1e-9
        if len(members) > direct:
            pivots = members[:: len(members) // n_pivots][:n_pivots]
            distance = np.stack([1 - both[members] / either[members] for both, either in map(self.overlaps, pivots)])
            near = distance <= distance.min(axis=0) + reach
            cells = [members[x] for x in near]
            if sum(len(c) ** 2 for c in cells) < 0.7 * len(members) ** 2:
                for cell in cells:
                    self.join(cell, direct, n_pivots)
                return
        for k, i in enumerate(members):
            rest = members[k + 1 :]
            rest = rest[self.labels[rest] != self.labels[i]]  # the others are known to belong together
            if len(rest):
                self.link(i, rest)


def link_near_duplicates(docs: DataFrame, block_shingles: int = 1_000_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of `docs` (`doc_id`, `text`).

    Documents link when they share at least 80 % of the shingles that either has. `component_id` is the smallest id
    that links lead to, the document's own included. A document without words, or with a null text, has no shingles
    and links with nothing. Rows without an id link with nothing either and have no component. Rows with the same id
    count as one document with several texts. Other columns are left out.

    Documents with the same set are one from the start, so thousands of copies cost no more than one. A region with
    more than `block_shingles` shingles is divided into blocks, and each pair of blocks is joined by its own task.
    """
    spark = docs.sparkSession
    path = storage.scratch_path(spark, "near-duplicates")
    _described(docs).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    same = ["set_hash", "set_check", "n_shingles"]
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"))
    classes.write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    members = classes.select("node", F.explode("bands").alias("band"))
    first = members.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    regions = connected_components(members.join(first, "band").select(F.col("node").alias("a"), F.col("first").alias("b")))
    sizes = regions.join(classes.select("node", "n_shingles"), "node").groupBy("component").agg(F.sum("n_shingles").alias("n"))
    blocks = F.ceil(F.col("n") / block_shingles).cast("int")
    regions = regions.join(sizes.select("component", blocks.alias("blocks")), "component")
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, mine).alias("low"), F.greatest(k, mine).alias("high")))

    @F.pandas_udf("binary")
    def shingle_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingles(text).tobytes())

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        region = Region([np.frombuffer(s, np.uint64) for s in rows["shingles"]])
        region.join(np.arange(len(rows)))
        return pd.DataFrame({"a": rows["node"], "b": rows["node"].to_numpy()[region.labels]})

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").where("text is not null")
    regional = texts.join(regions, "node").select("node", "component", shingle_set("text").alias("shingles"), F.explode(pairs).alias("pair"))
    links = regional.groupBy("component", "pair").applyInPandas(join, "a long, b long")
    nodes = connected_components(links)

    of_class = classes.join(nodes, "node", "left").select(*same, F.least("node", "component").alias("class_component"))
    found = sets.drop("bands").join(of_class, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))
