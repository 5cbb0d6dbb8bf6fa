"""Scoring every book for every search, in blocks.

A search scores all books that contain one of its words, so the number of
scores grows with searches times books. Both are divided into blocks, and a
task scores one block of books for one block of searches with vector sums. It
passes on each search's best books only, so scores that cannot win never
leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOOKS, SEARCHES = 16_384, 8_192  # of a block, on average
CELLS = 4_000_000  # of a table of weights, by word and book

BEST = "query string, book_id string, score double"


def _blocks(key: str, rows: Column, size: int) -> tuple[Column, Column]:
    """The block of a row, and the numbers of all blocks."""
    last = F.floor(rows / size).cast("int")
    return F.pmod(F.xxhash64(key), last + 1).cast("int"), F.sequence(F.lit(0), last)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, in ascending order; of equal scores the first ones."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > least)
    return np.sort(np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]]))


def _occurrences(books: pa.Table, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """Book, word and count of each word of ``vocabulary`` in each book, and the number of all words of each book."""
    ws = books["ws"].combine_chunks()
    length = pc.list_value_length(ws).to_numpy(zero_copy_only=False).astype(np.int64)
    word = pc.fill_null(pc.index_in(ws.flatten(), value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
    book = np.repeat(np.arange(len(length)), length)
    pair, count = np.unique((book * len(vocabulary) + word)[word >= 0], return_counts=True)
    return pair // len(vocabulary), pair % len(vocabulary), count, length


def _score_block(searches: pa.Table, books: pa.Table, mean_length: float, k: int, cells: int) -> pa.Table:
    """The ``k`` best books of a block for each search.

    Books are taken in the order of their ids, some at a time. Once a search
    has ``k`` books, another one must score higher than the worst of them, and
    books are passed over where the highest weights of its words cannot do so.
    """
    books = books.take(pc.sort_indices(books["book_id"]))
    asked = searches["words"].combine_chunks()
    sizes = pc.list_value_length(asked).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    flat = asked.flatten()
    vocabulary = pc.unique(flat.field("word"))
    wanted = pc.index_in(flat.field("word"), value_set=vocabulary).to_numpy(zero_copy_only=False)
    rarity = np.zeros(len(vocabulary))
    rarity[wanted] = flat.field("rarity").to_numpy(zero_copy_only=False)

    book, word, count, length = _occurrences(books, vocabulary)
    weight = rarity[word] * 2.2 * count / (count + 0.3 + 0.9 * length[book] / mean_length)
    found = [(np.empty(0, np.int64), np.empty(0))] * len(sizes)
    limit = np.zeros(len(sizes))  # what a further book must exceed
    step = max(256, min(4096, cells // len(vocabulary)))
    for at in range(0, len(length), step):
        here = slice(*np.searchsorted(book, [at, at + step]))
        weights = np.zeros((len(vocabulary), min(step, len(length) - at)))
        weights[word[here], book[here] - at] = weight[here]
        highest = np.add.reduceat(weights.max(axis=1)[wanted], starts)
        for q in np.flatnonzero(highest * (1 + 1e-9) > limit):
            scores = weights[wanted[starts[q] : starts[q] + sizes[q]]].sum(axis=0)
            new = np.flatnonzero(scores > limit[q])
            if len(new):
                places = np.concatenate([found[q][0], new + at])
                rounded = np.concatenate([found[q][1], np.round(scores[new], 6)])
                top = _best(rounded, k)
                found[q] = places[top], rounded[top]
                if len(top) == k:
                    limit[q] = rounded[top].min() + 4e-7  # less would be rounded to the same score at most
    per_search = [len(places) for places, _ in found]
    return pa.table({
        "query": searches["query"].take(pa.array(np.repeat(np.arange(len(sizes)), per_search))),
        "book_id": books["book_id"].take(pa.array(np.concatenate([places for places, _ in found]))),
        "score": np.concatenate([scores for _, scores in found]),
    })


def best_of_blocks(searches: DataFrame, docs: DataFrame, n_searches: Column, n_books: Column, mean_length: Column, k: int) -> DataFrame:
    """``(query, book_id, score)`` of at least the ``k`` best books for each search, by BM25 rounded to 6 decimals.

    ``searches`` has ``query`` and ``words``, a list of words that occur in
    books, with their rarity; ``docs`` has ``book_id`` and all words ``ws``.
    """
    search_block, search_blocks = _blocks("query", n_searches, SEARCHES)
    book_block, book_blocks = _blocks("book_id", n_books, BOOKS)
    left = searches.select("query", "words", mean_length.alias("mean_length"), search_block.alias("s"), F.explode(book_blocks).alias("b"))
    right = docs.select("book_id", "ws", book_block.alias("b"), F.explode(search_blocks).alias("s"))
    cells = CELLS

    def score(some: pa.Table, books: pa.Table) -> pa.Table:
        if not some.num_rows or not books.num_rows:
            return pa.table({"query": pa.array([], "string"), "book_id": pa.array([], "string"), "score": pa.array([], "double")})
        return _score_block(some, books, some["mean_length"][0].as_py(), k, cells)

    return left.groupBy("s", "b").cogroup(right.groupBy("s", "b")).applyInArrow(score, BEST)
