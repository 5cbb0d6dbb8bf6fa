"""Cutting of repeated strings against a search for every window."""

from __future__ import annotations

import random

import pytest

from folio.llm.repeated_strings import cut_repeated_strings
from folio.llm.suffixes import suffix_array


def expected_cuts(docs):
    first = {}
    texts = {i: (t or "").encode() for i, t in docs if i is not None}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 49):
            first.setdefault(texts[i][k : k + 50], i)
    for i, data in texts.items():
        cut = [False] * (len(data) + 1)
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < i:
                cut[k : k + 50] = [True] * 50
        spans = [k for k in range(len(data) + 1) if cut[k] != (k > 0 and cut[k - 1])]
        yield i, list(zip(spans[::2], spans[1::2], strict=True)), bytes(b for b, c in zip(data, cut, strict=False) if not c)


@pytest.mark.parametrize("bucket_bytes", [16_000_000, 5000])
def test_cuts_match_a_search_for_every_window(docs_of, prose, bucket_bytes):
    rng = random.Random(4)
    passages = [prose(n) for n in (8, 9, 12, 30, 80)] + ["x" * 120, "ab" * 70, "é" * 60]
    docs = [(None, passages[4]), (900, None), (901, ""), (902, "short")]
    for i in range(60):
        parts = [prose(rng.randint(0, 20))] + [rng.choice(passages)[rng.randint(0, 9) :] + prose(rng.randint(0, 9)) for _ in range(3)]
        docs.append((i * 37 % 101, " ".join(parts)))
    docs += [(500, docs[9][1]), (501, docs[9][1]), (501, docs[9][1])]
    got = cut_repeated_strings(docs_of(docs), bucket_bytes).collect()
    expected = {i: (spans, kept) for i, spans, kept in expected_cuts(docs)}
    assert len(got) == len(docs) and sum(len(s) for s, _ in expected.values()) > 60
    for r in got:
        if r["doc_id"] is None:
            assert r["spans"] == [] and bytes(r["kept"]).decode() == passages[4]
        else:
            assert ([(s["start"], s["end"]) for s in r["spans"]], bytes(r["kept"])) == expected[r["doc_id"]]
    assert cut_repeated_strings(docs_of([])).count() == 0


@pytest.mark.parametrize("n_shared", [30, 49])
def test_strings_shorter_than_a_window_are_not_cut(docs_of, prose, n_shared):
    docs = []
    for _ in range(20):
        shared = prose(40).replace("é", "e")[:n_shared]  # one byte each
        docs += [(len(docs) + k, f"{prose(12)} {k}{shared}{k} {prose(12)}") for k in range(2)]
    got = cut_repeated_strings(docs_of(docs)).collect()
    assert sorted((r["doc_id"], r["spans"], bytes(r["kept"]).decode()) for r in got) == [(i, [], t) for i, t in docs]


def test_suffixes_come_in_order():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randint(0, rng.choice([0, 1, 3])) for _ in range(rng.randint(0, 50))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i, text=text: text[i:])
