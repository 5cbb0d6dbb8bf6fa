"""Hard negatives against a search over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm.hard_negatives import mine_hard_negatives, spanning_tree, walk_tree

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def all_pairs(rows, every, scale=256):
    """What each anchor gets when its score with every row is computed."""
    usable = {}
    for i, v, label, _ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v):
            whole = [int(np.floor(np.float64(np.float32(x)) * scale)) for x in v]
            usable[i] = min(usable.get(i, (label, whole)), (label, whole))
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1], strict=False))
    out = []
    for a in usable:
        if a % every == 0:
            order = sorted(usable, key=lambda b: (-score(a, b), b))
            for p in [b for b in order if b != a and usable[b][0] == usable[a][0]][:5]:
                top = score(a, p)
                near = [b for b in order if usable[b][0] != usable[a][0] and 80 * top <= 100 * score(a, b) <= 100 * top]
                out += [(a, p, k, b, top, score(a, b)) for k, b in enumerate(near[:5], 1)]
    return sorted(out)


def made(n, rng, copies=0.3):
    base = rng.normal(size=(n, 12)) / 3
    for i in range(1, n):
        if rng.random() < copies:
            base[i] = base[rng.integers(i)] + (rng.normal(size=12) / 50 if rng.random() < 0.5 else 0)
    return [(int(i), [float(x) for x in v], int(rng.integers(3)), "x") for i, v in enumerate(base)]


@pytest.mark.parametrize("at_once", [4096, 7])
def test_mined_rows_match_all_pairs(spark, at_once):
    rows = made(400, np.random.default_rng(5))
    rows += [(500, None, 1, "x"), (510, [0.1] * 12, None, "x"), (520, [float("nan")] * 12, 1, "x"), (530, [float("inf")] + [0.0] * 11, 1, "x"), (540, [None, 1.0], 1, "x"),
             (550, [], 1, "x"), (560, [0.5, 0.5], 2, "x"), (570, [0.0] * 12, 0, "x"), (10, rows[3][1], 2, "x"), (20, rows[20][1], rows[20][2], "x")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    mined = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, anchors_at_once=at_once)
    got = sorted(tuple(r) for r in mined.collect())
    assert got == all_pairs(rows, 10) and len(got) > 100


def test_no_rows_or_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, "x")], SCHEMA)
    assert mine_hard_negatives(one, F.lit(True)).count() == 0 and mine_hard_negatives(one, F.lit(False)).count() == 0


def test_bounds_save_scores_and_lose_none():
    rng = np.random.default_rng(6)
    # Anchors in tight groups: a neighbour's score says much.
    anchors = (rng.normal(size=(10, 16)).repeat(30, 0) * 100 + rng.normal(size=(300, 16))).astype(np.int64)
    rows = (rng.normal(size=(1000, 16)) * 100).astype(np.int64)
    exact, seen = anchors @ rows.T, {}
    least = int(np.quantile(exact, 0.99))
    tree = spanning_tree(anchors)
    scored = walk_tree(tree, anchors, rows, lambda a, low, high: high >= least, lambda a, at, s: seen.update({(a, int(i)): int(v) for i, v in zip(at, s, strict=True)}))
    wanted = {(int(a), int(i)): int(exact[a, i]) for a, i in zip(*np.nonzero(exact >= least), strict=True)}
    assert wanted.items() <= seen.items() and all(exact[k] == v for k, v in seen.items())
    assert scored < 0.2 * exact.size
    assert len(tree) == 300 and sum(d for _, _, d in tree) < 300 * 20
