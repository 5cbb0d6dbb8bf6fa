"""Operators on single texts and on shared passages, against plain-Python versions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm import rows
from folio.llm.benchmark_text import mark_benchmark_text
from folio.llm.line_chunks import cut_into_chunks, find_repeated_chunks, remove_repeated_chunks
from folio.llm.quality import Measures, keep_by_rules, measure_quality
from folio.llm.shards import assign_shards, jump_hash

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ODD = [(None, "no id"), (None, "no id"), (900, None), (901, ""), (902, " \n\t "), (903, "one")]


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def shared_words(docs, items):
    """For each document, the positions of words in runs that an item has, and the ids of these items."""
    runs = {}
    for item, text in items:
        w = WORD.findall(lowered(text))
        for i in range(max(len(w) - 9, min(len(w), 1))):
            runs.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    sizes = {len(r) for r in runs}
    for doc_id, text in docs:
        w, hit, found = WORD.findall(lowered(text)), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if run := runs.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= run
        yield doc_id, len(w), len(hit), sorted(found)


def test_benchmark_passages_match_a_word_by_word_search(spark, docs_of, prose):
    items = [(i, prose(8 + 4 * i)) for i in range(12)] + [(20, "two Words"), (21, "!!"), (22, None), (23, "É x"), (3, prose(30))]
    docs = [(i, prose(120)) for i in range(40)] + ODD
    for i, (item, text) in enumerate(items[:12]):
        words = text.split()
        docs.append((100 + i, f"{prose(15)} {' '.join(words[: 9 + i]).upper()} {prose(9)} {' - '.join(words)}"))
    docs += [(200, "has two - words, É x"), (201, "é x"), (202, items[5][1]), (202, items[5][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = mark_benchmark_text(docs_of(docs), benchmark).collect()
    got = sorted(((r["doc_id"], r["n_words"], r["n_hit"], list(r["items"])) for r in found), key=str)
    assert got == sorted(shared_words(docs, items), key=str)
    assert mark_benchmark_text(docs_of(docs), benchmark.limit(0)).where("n_hit > 0 or size(items) > 0").count() == 0
    assert mark_benchmark_text(docs_of(docs).limit(0), benchmark).count() == 0


def test_repeated_passages_go_and_the_rest_stays(spark, docs_of, prose):
    passage = "\n".join(prose(12).replace("\n", " ") for _ in range(12))
    texts = ["\n".join(prose(10).replace("\n", " ") for _ in range(8)) for _ in range(6)]
    docs = [(i, f"{t}\n{passage}\n{prose(9)}") for i, t in enumerate(texts)] + ODD + [(50, texts[0]), (50, texts[0]), (51, passage)]
    source = docs_of(docs).withColumn("n_chars", F.length("text").cast("long"))
    out = remove_repeated_chunks(source)
    assert out.columns == [*source.columns, "n_removed_lines"]
    rows = {(r["doc_id"], i): r for i, r in enumerate(sorted(out.collect(), key=str))}
    assert len(rows) == len(docs)
    lines_before = Counter(line for _, t in docs for line in (t or "").split("\n"))
    kept = {r["doc_id"]: r for r in rows.values()}
    assert kept[0]["text"] == docs[0][1] and kept[0]["n_removed_lines"] == 0
    for i in range(1, 6):
        text = kept[i]["text"]
        assert kept[i]["n_removed_lines"] >= 6 and len(text) == kept[i]["n_chars"]
        assert set(texts[i].split("\n")) <= set(text.split("\n"))  # nothing that occurs once is lost
    everything = {line for r in rows.values() for line in (r["text"] or "").split("\n")}
    assert everything == set(lines_before)  # one copy of every line is left
    assert kept[900]["text"] is None and kept[901]["text"] == ""


def without_copies(docs):
    """For each document, the lines left when every pair of lines and every line of over 50 words goes where it comes again."""
    seen = set()
    for doc_id, text in docs:
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        chunks = [(i, j + 1, (lines[i], lines[j])) for i, j in zip(filled, filled[1:], strict=False)]
        chunks += [(i, i + 1, lines[i]) for i in filled if len(lines[i].split()) > 50]
        gone = set()
        for start, end, chunk in sorted(chunks, key=lambda c: c[:2]):
            gone |= set(range(start, end)) if chunk in seen else set()
            seen.add(chunk)
        yield doc_id, "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def test_passages_of_any_number_of_lines_go(docs_of, prose):
    line = lambda n: prose(n).replace("\n", " ")
    own = lambda: "\n".join(line(7) for _ in range(3))
    docs = []
    for n_lines in range(1, 6):
        for n_words in (9, 50, 51):
            passage = "\n".join(line(n_words) for _ in range(n_lines))
            before, after = own(), own()
            docs += [(len(docs), f"{own()}\n{passage}\n{own()}"), (len(docs) + 1, f"{before}\n{passage}\n{after}")]
            whole = n_lines > 1 or n_words > 50
            assert list(without_copies(docs))[-1][1] == (f"{before}\n{after}" if whole else docs[-1][1])
    a, b, c = line(8), line(8), line(60)
    docs += [(100, f"{a}\n\n{b}\n{c}"), (101, f"{own()}\n\n{a}\n\n{b}\n\n{own()}"), (102, f"\n{a}\n\n{own()}\n\n{c}\n"), (103, "\n".join([a, b] * 4))]
    got = sorted((r["doc_id"], r["text"], r["n_removed_lines"]) for r in remove_repeated_chunks(docs_of(docs)).collect())
    assert got == list(without_copies(docs))


def test_an_inserted_line_moves_only_boundaries_beside_it(docs_of, prose):
    lines = [prose(6).replace("\n", " ") for _ in range(200)]
    chunks = {0: set(), 1: set()}
    docs = docs_of([(0, "\n".join(lines)), (1, "\n".join([*lines[:90], "put in", *lines[90:]]))])
    for r in cut_into_chunks(rows.keyed(docs)).collect():
        assert r["end"] - r["start"] == r["n_lines"]
        chunks[r["doc_id"]].add(tuple(x["line"] for x in r["lines"][: r["n_lines"]]))
    assert [line for c in sorted(chunks[0], key=lambda c: lines.index(c[0])) for line in c] == lines
    assert 30 < len(chunks[0]) < 80
    assert len(chunks[0] - chunks[1]) <= 2


def test_a_repeated_chunk_stays_where_it_comes_first(docs_of):
    text = "one\ntwo\nthree"
    docs = rows.keyed(docs_of([(1, text), (2, text), (3, text)]))
    chunks = cut_into_chunks(docs, mean_lines=2**40)
    summary = chunks.select("doc_id", "text_hash", "start", "n_lines", F.xxhash64(F.lit(text)).alias("hash"))
    assert sorted(r["doc_id"] for r in find_repeated_chunks(chunks, summary).collect()) == [2, 3]


def plain_measures(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_quality_measures_match_their_definitions(docs_of, prose):
    docs = ODD + [(1, prose(200)), (2, "a b c d a b c " * 9), (3, "x\ny\nx\n \n \nx"), (4, "a b c a b c"), (5, "# | é é\x1ca " * 20), (2**62 + 1, "a a a a"), (None, "b")]
    got = measure_quality(docs_of(docs)).collect()
    assert sorted((str(r[0]), *r[1:6]) for r in got) == sorted((str(i), *plain_measures(t)) for i, t in docs)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[1]["kept"] and not by_id[2]["kept"] and by_id[2]["base_failed"] and not by_id[903]["kept"]


def test_order_of_rules_never_changes_the_verdict(docs_of, prose):
    texts = [prose(80), prose(80).upper(), prose(60).replace(" ", " # "), "the " * 70, ""] * 8
    docs = docs_of(enumerate(texts)).coalesce(1)
    verdicts = [{r["doc_id"]: r["kept"] for r in keep_by_rules(docs, trial=n).collect()} for n in (0, 3, 1000)]
    assert verdicts[0] == verdicts[1] == verdicts[2] and set(verdicts[0].values()) == {True, False}
    assert Measures("A b").upper_share == 0.5


def test_a_new_shard_takes_documents_only_into_itself():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 20_000)
    before, after = jump_hash(keys, 24), jump_hash(keys, 25)
    moved = before != after
    assert set(after[moved]) == {24} and 0.02 < moved.mean() < 0.06
    sizes = np.bincount(before, minlength=24)
    assert len(sizes) == 24 and sizes.min() > 0.8 * sizes.mean()
    assert (jump_hash(keys, 1) == 0).all()


@pytest.mark.parametrize("slices", [1, 7])
def test_slots_are_gapless_in_each_shard(docs_of, prose, slices):
    docs = ODD + [(i, prose(3)) for i in range(300)]
    rows = assign_shards(docs_of(docs), 5, slices).collect()
    assert len(rows) == len(docs)
    for shard in range(5):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    sizes = Counter((r["doc_id"], r["size"]) for r in rows)
    assert sizes == Counter((i, len((t or "").encode()) + 8) for i, t in docs)
    assert assign_shards(docs_of([]), 5).count() == 0
