"""Hard negatives for contrastive training: texts of another label that score nearly as high as a positive.

Anchors are compared with all vectors, a block of anchors at a time. The anchors of a block form a minimum spanning tree
by distance. When an anchor's score with a vector is known, or known to lie between two bounds, the score of its
neighbour in the tree differs by at most their distance times the vector's length. Only vectors whose bounds reach into
the range of scores that still matters are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.sources import storage

EXACT = 2.0**53  # whole numbers up to this are exact in floating point
ROWS_AT_ONCE = 2048

#: For each anchor: the vectors of a batch whose score may count, given all lower and upper bounds.
Wanted = Callable[[int, np.ndarray, np.ndarray], np.ndarray]
Found = Callable[[int, np.ndarray, np.ndarray], None]


def as_matrix(vectors: pd.Series | list, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """A minimum spanning tree as (point, parent, distance), parents first; the first point has itself as its parent."""
    points = points.astype(float)
    lengths = (points**2).sum(1)
    near, parent = np.full(len(points), np.inf), np.zeros(len(points), np.int64)
    left, here, tree = np.ones(len(points), bool), 0, [(0, 0, 0.0)]
    for _ in range(len(points) - 1):
        left[here] = False
        apart = np.sqrt(np.maximum(lengths + lengths[here] - 2 * points @ points[here], 0))
        closer = left & (apart < near)
        near[closer], parent[closer] = apart[closer], here
        here = int(np.where(left, near, np.inf).argmin())
        tree.append((here, int(parent[here]), float(near[here])))
    return tree


def walk_tree(tree: list[tuple[int, int, float]], anchors: np.ndarray, rows: np.ndarray, wanted: Wanted, found: Found) -> int:
    """Score the rows that matter to each anchor; returns how many scores were computed.

    `wanted` picks rows by their bounds, and `found` takes the anchor, the places of these rows and their exact scores.
    """
    sizes = np.sqrt((rows.astype(float) ** 2).sum(1))
    longest = np.sqrt((anchors.astype(float) ** 2).sum(1).max())
    if sizes.max(initial=0) * longest < EXACT:
        anchors, rows = anchors.astype(float), rows.astype(float)
    slack = 1 + 1e-9 * sizes * longest  # more than rounding can add
    children = np.bincount([parent for _, parent, _ in tree[1:]], minlength=len(anchors))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    scored = 0
    for anchor, parent, distance in tree:
        if bounds:
            low, high = bounds[parent]
            low, high = low - distance * sizes - slack, high + distance * sizes + slack
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
        else:
            low, high = np.full(len(rows), -np.inf), np.full(len(rows), np.inf)
        at = np.flatnonzero(wanted(anchor, low, high))
        scores = rows[at] @ anchors[anchor] if len(at) < len(rows) else rows @ anchors[anchor]
        scored += len(at)
        if len(at):
            found(anchor, at, scores.astype(np.int64))
        if children[anchor]:
            low[at] = high[at] = scores
            bounds[anchor] = low, high
    return scored


def _best(kept: np.ndarray | None, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """The first n of (score, id), by falling score and then rising id, among those kept and new ones."""
    new = np.stack([scores, ids], 1)
    every = new if kept is None else np.concatenate([kept, new])
    return every[np.lexsort((every[:, 1], -every[:, 0]))[:n]]


def _rows_of(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.iloc[start : start + ROWS_AT_ONCE]
            yield part["vec_id"].to_numpy(np.int64), part["label"].to_numpy(np.int64), as_matrix(part["vector"], width)


class _Block:
    """A block of anchors with its tree."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.ids, self.labels = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
        self.vectors = as_matrix(rows["vector"], max(map(len, rows["vector"])))
        self.tree = spanning_tree(self.vectors)

    def find_positives(self, n: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """The n best rows with the label of each anchor, among the rows that a task sees."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best: dict[int, np.ndarray] = {}
            for ids, labels, rows in _rows_of(batches, self.vectors.shape[1]):
                def wanted(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    least = best[a][-1, 0] if a in best and len(best[a]) == n else -np.inf
                    return (labels == self.labels[a]) & (ids != self.ids[a]) & (high >= least)

                def found(a: int, at: np.ndarray, scores: np.ndarray) -> None:
                    best[a] = _best(best.get(a), scores, ids[at], n)

                walk_tree(self.tree, self.vectors, rows, wanted, found)
            out = [(a, *map(int, row)) for a, kept in best.items() for row in kept]
            yield pd.DataFrame(out, columns=["anchor", "positive_score", "positive_id"]).astype("int64")

        return run

    def find_negatives(self, positives: pd.DataFrame, n: int, percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """For each positive, the n best rows of another label from `percent` of its score up to its score."""
        tops = {a: sorted(set(g)) for a, g in positives.groupby("anchor")["positive_score"] if max(g) >= 0}

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best: dict[tuple[int, int], np.ndarray] = {}

            def least(a: int, top: int) -> int:
                """The lowest score that can still be among the first."""
                lowest, kept = -(-percent * top // 100), best.get((a, top))
                return lowest if kept is None or len(kept) < n else max(lowest, int(kept[-1, 0]))

            for ids, labels, rows in _rows_of(batches, self.vectors.shape[1]):
                def wanted(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    other = labels != self.labels[a]
                    ranges = [(high >= least(a, top)) & (low <= top) for top in tops.get(a, ()) if top >= 0]
                    return other & np.logical_or.reduce(ranges) if ranges else np.zeros(len(ids), bool)

                def found(a: int, at: np.ndarray, scores: np.ndarray) -> None:
                    for top in tops[a]:
                        inside = (scores >= least(a, top)) & (scores <= top) if top >= 0 else np.zeros(len(at), bool)
                        if inside.any():
                            best[a, top] = _best(best.get((a, top)), scores[inside], ids[at][inside], n)

                walk_tree(self.tree, self.vectors, rows, wanted, found)
            out = [(*key, *map(int, row)) for key, kept in best.items() for row in kept]
            yield pd.DataFrame(out, columns=["anchor", "positive_score", "negative_score", "negative_id"]).astype("int64")

        return run


def _first(rows: DataFrame, keys: list[str], score: str, row_id: str, n: int) -> DataFrame:
    """The n first rows of each key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) with components times `scale`, rounded down, for rows that can take part; one for each id."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    vectors = usable.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector")).alias("row"))
    return vectors.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, percent: int = 80,
    scale: int = 256, anchors_at_once: int = 4096,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from `rows` (`vec_id`, `label`, `embedding`).

    The score of two vectors is the inner product of their components times `scale`, rounded down. Higher scores come
    first, then smaller ids. An anchor's positives are the first other rows with its label. The negatives of a positive
    are the first rows of other labels that have at least `percent` percent of its score and at most its score.

    Rows without an id, a label or a vector, or with a missing or infinite component, take no part. Of rows that share an
    id, the one with the smallest label and vector counts. A shorter vector ends in zeros. Scores must fit in 63 bits.
    `anchors_at_once` bounds what the driver and each task hold of the anchors; more anchors take more passes.
    """
    spark: SparkSession = rows.sparkSession
    path = storage.scratch_path(spark, "hard-negatives")
    whole_vectors(rows, scale).write.parquet(f"{path}/vectors")
    vectors = spark.read.parquet(f"{path}/vectors")
    anchors = vectors.where(is_anchor)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    last = None
    while True:
        block = (anchors if last is None else anchors.where(F.col("vec_id") > last)).orderBy("vec_id").limit(anchors_at_once).toPandas()
        if block.empty:
            break
        last = int(block["vec_id"].iloc[-1])
        tree = _Block(block)
        seen = vectors.mapInPandas(tree.find_positives(n_positives), "anchor long, positive_score long, positive_id long")
        positives = _first(seen, ["anchor"], "positive_score", "positive_id", n_positives).drop("rank").toPandas()
        seen = vectors.mapInPandas(tree.find_negatives(positives, n_negatives, percent), "anchor long, positive_score long, negative_score long, negative_id long")
        negatives = _first(seen, ["anchor", "positive_score"], "negative_score", "negative_id", n_negatives)
        positives["anchor_id"] = tree.ids[positives["anchor"].to_numpy(np.int64)]
        known = spark.createDataFrame(positives, "anchor long, positive_score long, positive_id long, anchor_id long")
        mined = negatives.join(F.broadcast(known), ["anchor", "positive_score"])
        mined.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in schema.split(", ")]).write.mode("append").parquet(f"{path}/mined")
    return spark.read.schema(schema).parquet(f"{path}/mined") if last is not None else spark.createDataFrame([], schema)
