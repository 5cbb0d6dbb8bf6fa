"""The load's scan, validation and dedupe against a plain-Python version over the test pages."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from oracle import data_dir

from folio.plans import load_jobs as LJ

TEXT = ["title", "subtitle", "description", "publisher", "publishedDate", "language"]


def _effective(path, load_id):
    t = pq.read_table(f"{path}/api_pages.parquet").to_pylist()
    best = {}
    for r in t:
        if r["load_id"] != load_id or r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"], parse_float=Decimal)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        k = (r["search_ord"], r["start_index"])
        rank = (r["fetched_at"], r["fetch_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r, doc)
    return best


def _reason(it, key):
    if not isinstance(it, dict):
        return "shape"
    vi, si = it.get("volumeInfo"), it.get("saleInfo")
    if vi is not None and not isinstance(vi, dict) or si is not None and not isinstance(si, dict):
        return "shape"
    vi, si = vi or {}, si or {}
    if it.get("id") is not None and not isinstance(it["id"], str):
        return "shape"
    for f in TEXT:
        if vi.get(f) is not None and not isinstance(vi[f], str):
            return "shape"
    for f in ("authors", "categories"):
        for e in vi.get(f) or []:
            if e is not None and not isinstance(e, str):
                return "shape"
    if not it.get("id"):
        return "no_id"
    if any(e is None for f in ("authors", "categories") for e in (vi.get(f) or [])):
        return "null_element"
    lens = [(it["id"], 50), (vi.get("title"), 500), (vi.get("language"), 10), (key, 255),
            (si.get("country"), 50), (si.get("saleability"), 50)]
    for p in ("listPrice", "retailPrice"):
        lens.append(((si.get(p) or {}).get("currencyCode"), 3))
    for e in vi.get("industryIdentifiers") or []:
        lens += [(e.get("type"), 20), (e.get("identifier"), 50)]
    if any(v is not None and len(v) > n for v, n in lens):
        return "too_long"
    two = Decimal("0.01")
    r = vi.get("averageRating")
    if r is not None and abs(Decimal(r).quantize(two, ROUND_HALF_UP)) >= 10:
        return "overflow"
    for p in ("listPrice", "retailPrice"):
        a = (si.get(p) or {}).get("amount")
        if a is not None and abs(Decimal(a).quantize(two, ROUND_HALF_UP)) >= 100_000_000:
            return "overflow"
    return None


def _expected(path, load_id):
    rows, firsts, copies = [], {}, {}
    for (so, si), (_, r, doc) in sorted(_effective(path, load_id).items()):
        items = doc.get("items")
        if not isinstance(items, list):
            continue
        for pos, it in enumerate(items):
            reason = _reason(it, r["search_key"])
            bid = it.get("id") if isinstance(it, dict) and isinstance(it.get("id"), str) else None
            rows.append((so, si, pos, bid, reason))
            if reason is None:
                copies[bid] = copies.get(bid, 0) + 1
                firsts.setdefault(bid, (bid, so, r["search_key"], si, pos))
    dedupe = [v + (copies[k],) for k, v in firsts.items()]
    return rows, dedupe


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_and_dedupe_match_plain_python(spark, folder):
    path = data_dir(folder)
    for load_id in (1, 2):
        rows, dedupe = _expected(path, load_id)
        got = sorted(tuple(r) for r in LJ.validate_items(spark, path, load_id).collect())
        assert got == sorted(rows)
        got_d = sorted(tuple(r) for r in LJ.dedupe_items(spark, path, load_id).collect())
        assert got_d == sorted(dedupe)


def _fold(name):
    import unicodedata

    decomposed = unicodedata.normalize("NFD", name.casefold())
    return "".join(c for c in decomposed if not unicodedata.combining(c))


def _kept_items(path, load_id):
    seen = {}
    for (so, si), (_, r, doc) in sorted(_effective(path, load_id).items()):
        items = doc.get("items")
        if not isinstance(items, list):
            continue
        for pos, it in enumerate(items):
            if _reason(it, r["search_key"]) is None and it["id"] not in seen:
                seen[it["id"]] = (so, si, pos, it)
    return sorted(seen.values(), key=lambda x: x[:3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dimensions_match_plain_python(spark, folder):
    path = data_dir(folder)
    kept = _kept_items(path, 1)
    pubs, auths = {}, {}
    for so, si, pos, it in kept:
        vi = it.get("volumeInfo") or {}
        p = vi.get("publisher")
        p = "Unknown" if p is None else p
        if len(p) <= 255:
            pubs.setdefault(_fold(p), p)
        for a in vi.get("authors") or []:
            if a and len(a) <= 255:
                auths.setdefault(_fold(a), a)
    got_p = [r.publisher_name for r in LJ.build_publishers(spark, path).orderBy("publisher_id").collect()]
    got_a = [r.author_name for r in LJ.build_authors(spark, path).orderBy("author_id").collect()]
    assert got_p == list(pubs.values())
    assert got_a == list(auths.values())
    n_links = sum(len({_fold(a) for a in ((it.get("volumeInfo") or {}).get("authors") or []) if a and len(a) <= 255})
                  for *_, it in kept)
    assert LJ.link_authors(spark, path).count() == n_links


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_load_queries_match_duckdb(spark, folder):
    from oracle import diff, duck, rows_of_duck, rows_of_spark, same_multiset

    from folio.operators import clean_sql as Q

    path = data_dir(folder)
    con = duck(path)
    for job, sql in ((LJ.validate_items, Q.VALIDATE_ITEMS_SQL), (LJ.dedupe_items, Q.DEDUPE_ITEMS_SQL),
                     (LJ.load_report, Q.LOAD_REPORT_SQL), (LJ.reject_summary, Q.REJECT_SUMMARY_SQL),
                     (LJ.topic_overlap, Q.TOPIC_OVERLAP_SQL)):
        got = rows_of_spark(job(spark, path))
        want = rows_of_duck(con, sql)
        assert same_multiset(got, want), (job.__name__, diff(got, want))
