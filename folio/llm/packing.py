"""Pack tokenized documents into training windows of a fixed length.

Documents longer than a window are cut into full windows first. What is left of each document is packed best-fit
decreasing: longest first, each into the open window that it fills most tightly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.encoding import encoder

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Open windows under their remaining room, with a segment tree that tells which rooms occur."""

    def __init__(self, length: int):
        self.length = length
        self.leaves = 1 << length.bit_length()
        self.occurs = [False] * (2 * self.leaves)
        self.by_room: dict[int, list[int]] = {}
        self.opened = 0

    def _mark(self, room: int, occurs: bool) -> None:
        node = self.leaves + room
        while node and self.occurs[node] != occurs:
            self.occurs[node] = occurs
            if self.occurs[node ^ 1]:
                return
            node >>= 1

    def _tightest(self, least: int) -> int | None:
        """The smallest room of at least `least` that a window has."""
        node = self.leaves + least
        if self.occurs[node]:
            return least
        while node > 1 and (node & 1 or not self.occurs[node + 1]):
            node >>= 1
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node + (not self.occurs[2 * node])
        return node - self.leaves

    def place(self, size: int) -> tuple[int, int]:
        """The window that takes `size` tokens, and how many it held before."""
        room = self._tightest(size)
        if room is None:
            window, room = self.opened, self.length
            self.opened += 1
        else:
            window = self.by_room[room].pop()
            if not self.by_room[room]:
                self._mark(room, False)
        if room > size:
            windows = self.by_room.setdefault(room - size, [])
            windows.append(window)
            if len(windows) == 1:
                self._mark(room - size, True)
        return window, self.length - room


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    keeps_spaces: bool = False,
    with_ids: bool = True,
    block_tokens: int = 8_000_000,
) -> DataFrame:
    """Encode `docs` (`doc_id`, `text`) and return one row for each piece of a document.

    A piece is `length` tokens of its document from `start` on, and lies at `offset` in window `sequence_id`.
    `ids_crc32` is the CRC-32 of its ids as little-endian unsigned 32-bit integers; `ids` has them unless `with_ids`
    is off. Every document ends with `end_id`; a null text counts as empty and is that id alone. Repeated rows and
    rows without an id are packed like all others. Other columns are left out.

    Each partition packs its own documents, so nothing is shuffled. It sorts `block_tokens` at a time, which bounds
    its memory; windows stay open from block to block.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(length)
        base = TaskContext.get().partitionId() << 36
        end = np.array([end_id], "<u4").tobytes()
        held: list[tuple[int | None, bytes]] = []
        size = 0
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for doc_id, tokens in zip(ids, encoder(tokenizer, keeps_spaces).encode(batch.column("text").to_pylist()), strict=True):
                held.append((doc_id, tokens + end))
                size += len(held[-1][1]) // 4
                if size >= block_tokens:
                    yield from _packed(held, windows, base, with_ids)
                    held, size = [], 0
        yield from _packed(held, windows, base, with_ids)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(pack, PIECE + ", ids array<int>" * with_ids)


def _packed(
    docs: list[tuple[int | None, bytes]], windows: OpenWindows, base: int, with_ids: bool, rows_at_once: int = 2000
) -> Iterator[pa.RecordBatch]:
    """The pieces of some documents, given as their ids and tokens."""
    full = 4 * windows.length
    pieces = [(i, at, min(full, len(x) - at)) for i, (_, x) in enumerate(docs) for at in range(0, len(x), full)]
    pieces.sort(key=lambda p: -p[2])
    for first in range(0, len(pieces), rows_at_once):
        some = pieces[first : first + rows_at_once]
        data = [docs[i][1][at : at + size] for i, at, size in some]
        placed = [windows.place(size // 4) for _, _, size in some]
        columns = [
            pa.array([docs[i][0] for i, _, _ in some], pa.int64()),
            pa.array([at // 4 for _, at, _ in some], pa.int64()),
            pa.array([size // 4 for _, _, size in some], pa.int64()),
            pa.array([zlib.crc32(x) for x in data], pa.int64()),
            pa.array([len(docs[i][1]) // 4 for i, _, _ in some], pa.int64()),
            pa.array([base + window for window, _ in placed], pa.int64()),
            pa.array([offset for _, offset in placed], pa.int64()),
        ]
        if with_ids:
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in data])])
            values = pa.array(np.frombuffer(b"".join(data), "<i4"), pa.int32())
            columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values))
        names = [c.split()[0] for c in PIECE.split(", ")] + ["ids"] * with_ids
        yield pa.RecordBatch.from_arrays(columns, names)
