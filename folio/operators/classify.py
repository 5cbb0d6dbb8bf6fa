"""Predicting a category for books that have none, from books that have one.

A book's text becomes a vector over hashed words, each word weighted by how
rare it is among all books. A category is the mean direction of its labelled
books, with its own name as one more training text, which carries categories
that have few books. A book gets the category whose direction is closest.

Every word counts. Words share a fixed number of slots, so a category takes
the same memory however large the vocabulary; categories are scored in blocks
of bounded size, and only one block is sent to the tasks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.exprs import words

SLOTS = 1 << 14
BLOCK = 512  # categories scored at a time: 32 MB of weights
NAME_WEIGHT = 3.0  # of a category's name against the direction of its books


def _slots(*texts: str) -> Column:
    """Distinct word slots of some text columns."""
    found = F.concat(*[words(t) for t in texts])
    return F.array_distinct(F.transform(found, lambda w: F.pmod(F.xxhash64(w), F.lit(SLOTS)).cast("int")))


def slot_weights(texts: DataFrame) -> np.ndarray:
    """Squared log rarity of every slot among the books; at most ``SLOTS`` rows reach the driver."""
    n = texts.count()
    counts = texts.select(F.explode("slots").alias("slot")).groupBy("slot").count().toPandas()
    df = np.zeros(SLOTS)
    df[counts["slot"]] = counts["count"]
    return np.log((n + 1) / (df + 1)) ** 2


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def train(texts: DataFrame, labels: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(category_id, books, slots, sums)``: the added unit vectors of each category's books."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({
                "category_id": b["category_id"], "slots": b["slots"],
                "w": [_unit(weights[np.asarray(s, dtype=int)]) for s in b["slots"]],
            })

    rows = texts.join(labels, "book_id").select("category_id", "slots")
    vectors = rows.mapInPandas(spread, "category_id bigint, slots array<int>, w array<double>")
    pairs = vectors.select("category_id", F.explode(F.arrays_zip("slots", "w")).alias("x"))
    sums = pairs.groupBy("category_id", F.col("x.slots").alias("slot")).agg(F.sum("x.w").alias("w"))
    per = sums.groupBy("category_id").agg(F.collect_list(F.struct("slot", "w")).alias("x"))
    books = labels.groupBy("category_id").agg(F.count(F.lit(1)).alias("books"))
    return books.join(per, "category_id", "left").select(
        "category_id", "books", F.col("x.slot").alias("slots"), F.col("x.w").alias("sums"))


def _directions(block: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    """One unit row per category of a block, from its books and its name."""
    books = np.zeros((len(block), SLOTS), dtype=np.float32)
    names = np.zeros((len(block), SLOTS), dtype=np.float32)
    for i, (slots, sums, name) in enumerate(zip(block["slots"], block["sums"], block["name"])):
        if slots is not None:
            books[i, np.asarray(slots, dtype=int)] = sums
        name = np.asarray(name, dtype=int)
        names[i, name] = weights[name]
    return _unit(_unit(books) + NAME_WEIGHT * _unit(names))


def _score(texts: DataFrame, block: pd.DataFrame, weights: np.ndarray) -> DataFrame:
    """The best category of one block for every text; among equal ones that with most books."""
    block = block.sort_values(["books", "category_id"], ascending=[False, True])
    ids, books = block["category_id"].to_numpy(), block["books"].to_numpy()
    by_slot = np.ascontiguousarray((_directions(block, weights) * weights.astype(np.float32)).T)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            scores = [by_slot[np.asarray(s, dtype=int)].sum(axis=0) for s in b["slots"]]
            top = np.array([int(s.argmax()) for s in scores], dtype=int)
            yield pd.DataFrame({
                "book_id": b["book_id"], "category_id": ids[top], "books": books[top],
                "score": [float(s[t]) for s, t in zip(scores, top)],
            })

    return texts.mapInPandas(best, "book_id string, category_id bigint, books bigint, score double")


def predict(books: DataFrame, categories: DataFrame, labels: DataFrame, targets: DataFrame) -> DataFrame:
    """A ``category_id`` for every book of ``targets``, learned from ``labels``; NULL without categories."""
    texts = books.select("book_id", _slots("book_title", "book_subtitle", "book_description").alias("slots"))
    weights = slot_weights(texts)
    blocks = -(-categories.count() // BLOCK)
    model = categories.select("category_id", _slots("category_name").alias("name")).join(
        train(texts, labels, weights), "category_id", "left"
    ).fillna(0, ["books"])
    wanted = texts.join(targets.select("book_id"), "book_id", "left_semi")
    scored = [
        _score(wanted, model.where(F.pmod(F.xxhash64("category_id"), F.lit(blocks)) == i).toPandas(), weights)
        for i in range(blocks)
    ]
    if not scored:
        return targets.select("book_id", F.lit(None).cast("bigint").alias("category_id"))
    order = F.struct("score", "books", -F.col("category_id"))
    return reduce(DataFrame.unionByName, scored).groupBy("book_id").agg(
        F.max_by("category_id", order).alias("category_id"))


def category_classifier(books: DataFrame, categories: DataFrame, book_categories: DataFrame) -> DataFrame:
    """A predicted ``category_id`` for every book without category links."""
    targets = books.join(book_categories, "book_id", "left_anti")
    return predict(books, categories, book_categories, targets)


def holdout_accuracy(books: DataFrame, categories: DataFrame, book_categories: DataFrame) -> DataFrame:
    """Share of held-out labelled books (id ending in a digit) whose predicted category is linked.

    Trains on labelled books whose id ends in a letter, '-' or '_'.
    """
    held = F.col("book_id").rlike("[0-9]$")
    targets = books.join(book_categories.where(held), "book_id", "left_semi")
    found = predict(books, categories, book_categories.where(~held), targets)
    marked = found.join(book_categories.withColumn("hit", F.lit(1)), ["book_id", "category_id"], "left")
    return marked.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("hit", F.lit(0))).alias("right")
    ).select("n", "right", (F.col("right") / F.col("n")).alias("accuracy"))
