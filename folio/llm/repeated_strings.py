"""Cut strings of 50 bytes or more that a document with a smaller id has too.

Every 50-byte window of a text is known by its anchor: the smallest hash of 24 bytes inside it. Equal windows have equal
anchors, so they can be brought together by anchor, and neighbouring windows mostly share theirs. Only anchors that
several documents have are followed up. The stretches of text around one anchor are then compared in full: when they
differ, a suffix array over them puts equal windows next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.hashing import hash_windows, sliding_min
from folio.llm.suffixes import suffix_array
from folio.sources import storage

LENGTH = 50
GRAM = 24
ANCHOR_BYTES = 6  # what is kept of a hash; two equal by chance only bring more text to the comparison
STRETCH_BUCKETS = 8
AT_ONCE = 1000
SORTED_AT_ONCE = 300_000  # bytes in one suffix array, unless one anchor has more


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a text, and the first window of each run of windows that has one."""
    grams = hash_windows(np.frombuffer(text, np.uint8), GRAM) >> np.uint64(64 - 8 * ANCHOR_BYTES)
    if len(text) < LENGTH:
        return grams[:0], np.empty(0, np.int64)
    least = sliding_min(grams, LENGTH - GRAM + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first


def _packed(x: np.ndarray) -> bytes:
    """64-bit integers with all first bytes first, then all second bytes: like bytes together compress well."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(blobs: pd.Series) -> np.ndarray:
    return np.concatenate([np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(8, -1).T).view(np.uint64).ravel() for b in blobs])


def _shared_anchors(docs: DataFrame, n_buckets: int) -> DataFrame:
    """(doc_id, anchor) for every anchor that at least two documents have."""

    def list_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(anchors(text.encode())[0]) for text in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(x) for x in found])
            every = np.concatenate(found)
            bucket = (every % np.uint64(n_buckets)).astype(np.int32)
            order = np.lexsort((every, bucket))
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            groups = [g for g in np.split(order, cuts) if len(g)]
            rows = [(bucket[g[0]], _packed(every[g]), _packed(ids[g])) for g in groups]
            yield pd.DataFrame(rows, columns=["bucket", "anchors", "ids"]).astype({"bucket": "int32"})

    def keep_shared(rows: pd.DataFrame) -> pd.DataFrame:
        anchor, ids = _unpacked(rows["anchors"]), _unpacked(rows["ids"]).view(np.int64)
        order = np.argsort(anchor, kind="stable")
        anchor, ids = anchor[order], ids[order]
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        several = np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first)
        kept = np.repeat(several, np.diff(np.append(first, len(ids))))
        return pd.DataFrame({"doc_id": ids[kept], "anchor": anchor[kept].view(np.int64)})

    listed = docs.mapInPandas(list_anchors, "bucket int, anchors binary, ids binary")
    return listed.groupBy("bucket").applyInPandas(keep_shared, "doc_id long, anchor long")


def first_owners(stretches: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each window of each stretch, the smallest owner of any stretch that has the same window."""
    size = np.array([len(s) for s in stretches])
    data = np.frombuffer(b"".join(stretches), np.uint8)
    # One symbol for each byte, and an end after each stretch.
    stretch = np.repeat(np.arange(len(size)), size + 1)
    begin = np.cumsum(size + 1) - size - 1
    offset = np.arange(len(stretch)) - begin[stretch]
    text = np.zeros(len(stretch), np.int64)
    text[offset < size[stretch]] = data + np.int64(1)
    order = np.array(suffix_array(text.tolist()))
    order = order[(offset + LENGTH <= size[stretch])[order]]
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[order - stretch[order]]
    first = np.flatnonzero(np.append(True, (windows[1:] != windows[:-1]).any(1)))
    least = np.empty(len(text), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owners[stretch[order]], first), np.diff(np.append(first, len(order))))
    return [least[a : a + n - LENGTH + 1] for a, n in zip(begin.tolist(), size.tolist(), strict=True)]


def _take_copies(rows: pd.DataFrame) -> tuple[np.ndarray, pd.DataFrame]:
    """What to cut from stretches that an earlier document has in full, and the rows that are still open.

    Open are the first owners of stretches whose anchor has other stretches too.
    """
    if rows.empty:
        return np.empty((0, 3), np.int64), rows
    # Stretches of one anchor are equal if their hashes are: 64 bits more than the anchor has. Python's own will do, since
    # only this process compares them.
    size = rows["stretch"].map(len).to_numpy(np.int64)
    code = np.fromiter(map(hash, rows["stretch"]), np.int64, len(rows))
    order = np.lexsort((rows["doc_id"].to_numpy(), code, rows["anchor"].to_numpy()))
    rows, code, size = rows.iloc[order], code[order], size[order]
    anchor, ids, start = rows["anchor"].to_numpy(), rows["doc_id"].to_numpy(), rows["start"].to_numpy()
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new = new_anchor | np.append(True, code[1:] != code[:-1])
    copy = ids > np.repeat(ids[new], np.diff(np.append(np.flatnonzero(new), len(rows))))
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_anchor))
    several = np.repeat(kinds > 1, np.diff(np.append(np.flatnonzero(new_anchor), len(rows))))
    return np.stack([ids[copy], start[copy], start[copy] + size[copy]], 1), rows[several & ~copy]


def _trimmed(rows: pd.DataFrame) -> pd.DataFrame:
    """The stretches without windows at either end whose hash occurs once; those with no other windows are left out."""
    size = rows["stretch"].map(len).to_numpy(np.int64)
    joined = b"".join(rows["stretch"])
    begin = np.cumsum(size) - size
    row = np.repeat(np.arange(len(rows)), size)[: len(joined) - LENGTH + 1]
    at = np.flatnonzero(np.arange(len(row)) + LENGTH <= (begin + size)[row])
    _, kind, times = np.unique(hash_windows(np.frombuffer(joined, np.uint8), LENGTH)[at], return_inverse=True, return_counts=True)
    at = at[times[kind] > 1]
    if not len(at):
        return rows.iloc[:0]
    kept, first = np.unique(row[at], return_index=True)
    low, high = at[first], at[np.append(first[1:], len(at)) - 1] + LENGTH
    rows = rows.iloc[kept]
    return rows.assign(start=rows["start"] + low - begin[kept], stretch=[joined[a:b] for a, b in zip(low, high, strict=True)])


def _removed(rows: pd.DataFrame) -> pd.DataFrame:
    """(doc_id, start, end) of the bytes to cut, from all stretches (doc_id, anchor, start, end, stretch) of some anchors.

    Rows without a stretch are cuts that are known already.
    """
    known = rows["stretch"].isna()
    found = [rows.loc[known, ["doc_id", "start", "end"]].to_numpy(np.int64)]
    whole, rows = _take_copies(rows[~known])
    found.append(whole)
    if len(rows):
        rows = _trimmed(rows)
    if len(rows):
        whole, rows = _take_copies(rows)
        found.append(whole)
    # What is left differs between documents, but has windows in common.
    # One suffix array takes whole anchors, until they have SORTED_AT_ONCE bytes together.
    batch = rows["stretch"].map(len).cumsum() // SORTED_AT_ONCE
    for _, some in rows.groupby(batch.groupby(rows["anchor"]).transform("min")):
        least = first_owners(some["stretch"].tolist(), some["doc_id"].to_numpy())
        for doc_id, start, owners in zip(some["doc_id"], some["start"], least, strict=True):
            taken = np.flatnonzero(np.diff(np.concatenate([[False], owners < doc_id, [False]]).astype(np.int8)))
            found += [[[doc_id, start + a, start + b + LENGTH - 1]] for a, b in taken.reshape(-1, 2)]
    return pd.DataFrame(np.concatenate(found), columns=["doc_id", "start", "end"])


def cut_repeated_strings(docs: DataFrame, bucket_bytes: int = 16_000_000) -> DataFrame:
    """(doc_id, spans, kept) of each row of `docs` (`doc_id`, `text`).

    A byte of the UTF-8 text is cut if a string of 50 bytes that covers it starts in a document with a smaller id as
    well. `spans` has the cut runs as (start, end), `kept` the other bytes put together. Strings never reach over the
    end of a text and are judged on the input. A null text is empty. Rows without an id are neither cut nor compared.
    Rows that repeat an id and its text are cut alike; the texts of one id should not differ.

    The work is divided into buckets of anchors, one for every `bucket_bytes` of text, and of stretches, which take more
    room, into STRETCH_BUCKETS times as many.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = total // bucket_bytes + 1

    def cut_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The stretches around shared anchors. Copies among AT_ONCE documents are settled here, so that of a passage
        which very many documents have, one stretch in AT_ONCE goes on."""
        for batch in (b.iloc[i : i + AT_ONCE] for b in batches for i in range(0, len(b), AT_ONCE)):
            rows, owners = [], {}
            for doc_id, text, shared in batch[["doc_id", "text", "shared"]].sort_values("doc_id").itertuples(index=False):
                data = text.encode()
                anchor, first = anchors(data)
                ends = np.append(first[1:], len(data) - LENGTH + 1) + LENGTH - 1
                kept = np.isin(anchor, np.asarray(shared, np.int64).view(np.uint64))
                run = None  # the last cut, which the next one may go on from
                for a, s, e in zip(anchor[kept].tolist(), first[kept].tolist(), ends[kept].tolist(), strict=True):
                    stretch = data[s:e]
                    if owners.setdefault(stretch, doc_id) == doc_id:
                        rows.append((doc_id, a, s, 0, stretch))
                    elif run and s <= run[3]:
                        run[3] = e
                    else:
                        run = [doc_id, 0, s, e, None]
                        rows.append(run)
            yield pd.DataFrame(rows, columns=["doc_id", "anchor", "start", "end", "stretch"])

    # Each step is written before the next, so that what it shuffled can be let go.
    path = storage.scratch_path(docs.sparkSession, "repeated-strings")
    known = docs.where("doc_id is not null")
    _shared_anchors(known, n_buckets).groupBy("doc_id").agg(F.collect_list("anchor").alias("shared")).write.parquet(f"{path}/anchors")
    shared = docs.sparkSession.read.parquet(f"{path}/anchors")
    stretches = known.join(shared, "doc_id").mapInPandas(cut_stretches, "doc_id long, anchor long, start long, end long, stretch binary")
    spread = F.when(F.col("stretch").isNull(), F.xxhash64("doc_id")).otherwise(F.col("anchor"))
    bucket = F.pmod(spread, F.lit(n_buckets * STRETCH_BUCKETS)).alias("bucket")
    removed = stretches.groupBy(bucket).applyInPandas(_removed, "doc_id long, start long, end long")
    removed.write.parquet(f"{path}/removed")
    removed = docs.sparkSession.read.parquet(f"{path}/removed").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs"))

    @F.pandas_udf("spans array<struct<start: long, end: long>>, kept binary")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, runs, strict=True):
            data, spans, kept, at = text.encode(), [], [], 0
            for run in own if own is not None else ():
                start, end = run["start"], min(run["end"], len(data))
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                elif start < end:
                    spans.append({"start": start, "end": end})
            for span in spans:
                kept.append(data[at : span["start"]])
                at = span["end"]
            rows.append((spans, b"".join([*kept, data[at:]])))
        return pd.DataFrame(rows, columns=["spans", "kept"])

    return docs.join(removed, "doc_id", "left").select("doc_id", cut("text", "runs").alias("cut")).select("doc_id", "cut.*")
