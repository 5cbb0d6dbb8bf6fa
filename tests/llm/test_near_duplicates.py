"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from folio.llm.components import connected_components
from folio.llm.near_duplicates import Region, link_near_duplicates


def plain_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def edited(text, share, rng):
    words = text.split(" ")
    for _ in range(int(share * len(words))):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block", [1_000_000, 3000])
def test_components_match_a_comparison_of_all_pairs(docs_of, prose, block):
    rng = random.Random(8)
    docs = [(None, "no id"), (900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE "), (905, "a b c d e f g h"), (906, "b c d e f g h")]
    for family in range(4):
        original = prose(160)
        docs += [(family + 10 * k, edited(original, rng.choice([0, 0.01, 0.02, 0.03, 0.05]), rng)) for k in range(1, 30)]
    docs += [(1000, docs[20][1]), (1001, docs[20][1].upper()), (1001, docs[20][1].upper())]
    got = link_near_duplicates(docs_of(docs), block).collect()
    sets = {i: plain_set(t) for i, t in docs if i is not None}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    assert len(got) == len(docs) and len(links) > 100 and len(set(expected.values())) > 20
    for r in got:
        if r["doc_id"] is None:
            assert r["component_id"] is None
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), expected[r["doc_id"]])


def test_pivots_lose_no_link():
    rng = np.random.default_rng(2)
    centres = [rng.integers(0, 10**6, 60) for _ in range(12)]
    sets = []
    for _ in range(500):
        s = centres[rng.integers(12)].copy()
        s[: rng.integers(0, 12)] = rng.integers(0, 10**6)
        s[rng.integers(0, 60, 4)] = rng.integers(0, 10**6, 4)
        sets.append(np.unique(s))
    by_pivots, one_by_one = Region(sets), Region(sets)
    by_pivots.join(np.arange(500), direct=10)
    one_by_one.join(np.arange(500), direct=500)
    assert (by_pivots.labels == one_by_one.labels).all()


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({n for link in links for n in link if link[0] != link[1]}, [x for x in links if x[0] != x[1]])
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
