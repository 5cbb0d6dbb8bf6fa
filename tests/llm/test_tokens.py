"""Token files and packing, against the tokenizer used directly on whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

from folio.llm.encoding import ChunkEncoder
from folio.llm.packing import OpenWindows, pack_documents
from folio.llm.token_files import read_token_files, with_checksums, write_token_files

ODD = [None, "", " ", "  x", "a  b\n\n c", "don't  \n\t'll.", "\x85a\xa0 b\x1cc", "É é", "a ́b", "<|endoftext|> a", "a., b.. .", "1. é. ʰ.", "\r\n"]


@pytest.mark.parametrize(("name", "keeps_spaces"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
@pytest.mark.parametrize("memory", [5, 600_000])
def test_ids_are_those_of_the_whole_text(tokenizers, prose, name, keeps_spaces, memory):
    path = os.path.join(tokenizers, name)
    direct = Tokenizer.from_file(path)
    texts = [t or "" for t in ODD] + [prose(n) for n in (1, 30, 400)] * 2
    got = ChunkEncoder(path, keeps_spaces, memory).encode(texts, at_once=500)
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == direct.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize(("name", "keeps_spaces"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_plain_words_need_only_the_model(tokenizers, monkeypatch, name, keeps_spaces):
    path = os.path.join(tokenizers, name)
    words = ["Ärger", "naïve", "ÿß", "WORD", "it", "øre"]
    text = " ".join([*words, *(w + end for w in words for end in (".", ",", "!!", "'", ").", "s'"))])
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    slow = []
    encoder = ChunkEncoder(path, keeps_spaces, memory=10)
    encoded = encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda texts: slow.extend(texts) or encoded(texts))
    for _ in range(2):
        assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == want
    assert {*slow} == {".", ",", "!!", "'", ")."} and len(encoder.known) < 100


def test_another_kind_of_tokenizer_splits_words_itself(tokenizers, tmp_path):
    own = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    own.pre_tokenizer = Sequence([Split("e", "isolated"), ByteLevel(add_prefix_space=False)])
    own.save(str(tmp_path / "own.json"))
    ids = next(ChunkEncoder(str(tmp_path / "own.json"), True).encode(["where there"]))
    assert np.frombuffer(ids, "<u4").tolist() == own.encode("where there").ids


def expected_ids(tokenizers, name, text, end):
    ids = Tokenizer.from_file(os.path.join(tokenizers, name)).encode(text or "", add_special_tokens=False).ids
    return [*ids, end]


def test_token_files_give_back_what_was_written(spark, tokenizers, docs_of, prose, tmp_out):
    docs = [(i * 7 % 31, t) for i, t in enumerate(ODD)] + [(None, "no id"), (40, prose(3000)), (41, "same"), (42, "same")]
    write_token_files(docs_of(docs), f"{tmp_out}/t", os.path.join(tokenizers, "byte_bpe_50k.json"))
    rows = sorted(read_token_files(spark, f"{tmp_out}/t").collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0)) and len(ids) == len(docs)
    start, texts = 0, dict(docs)
    for r in rows:
        assert list(r["ids"]) == expected_ids(tokenizers, "byte_bpe_50k.json", texts[r["doc_id"]], 0)
        assert r["start"] == start and r["n_tokens"] == len(r["ids"])
        start += r["n_tokens"]
    sums = {r["doc_id"]: r["ids_crc32"] for r in with_checksums(read_token_files(spark, f"{tmp_out}/t")).collect()}
    assert sums == {r["doc_id"]: zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows}
    write_token_files(docs_of([]), f"{tmp_out}/none", os.path.join(tokenizers, "byte_bpe_50k.json"))
    assert read_token_files(spark, f"{tmp_out}/none").count() == 0


def test_every_token_lies_in_one_piece_and_windows_have_no_gaps(tokenizers, docs_of, prose):
    docs = [(i, prose(n)) for i, n in enumerate([3, 700, 90, 41, 5, 60, 1, 33, 120, 8] * 4)] + [(100 + i, t) for i, t in enumerate(ODD)]
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    for block in (8_000_000, 700):
        pieces = pack_documents(docs_of(docs), path, length=256, block_tokens=block).collect()
        by_doc, by_window = {}, {}
        for p in pieces:
            assert p["length"] == len(p["ids"]) and p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes())
            by_doc.setdefault(p["doc_id"], []).append(p)
            by_window.setdefault(p["sequence_id"], []).append(p)
        for doc_id, text in docs:
            own = sorted(by_doc[doc_id], key=lambda p: p["start"])
            ids = [i for p in own for i in p["ids"]]
            assert ids == expected_ids(tokenizers, "word_bpe_49k.json", text, 1) and own[0]["doc_tokens"] == len(ids)
            assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        for window in by_window.values():
            at = 0
            for p in sorted(window, key=lambda p: p["offset"]):
                assert p["offset"] == at
                at += p["length"]
            assert at <= 256
    assert pack_documents(docs_of([]), path).count() == 0


def test_each_piece_goes_to_the_tightest_open_window():
    rng, windows, rooms = np.random.default_rng(3), OpenWindows(100), {}
    for size in rng.integers(1, 101, 3000).tolist():
        fitting = [r for r in rooms.values() if r >= size]
        window, offset = windows.place(size)
        assert 100 - offset == (min(fitting) if fitting else 100)
        assert rooms.get(window, 100) == 100 - offset
        rooms[window] = 100 - offset - size
