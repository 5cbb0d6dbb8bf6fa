"""Word corrections against a comparison of all words."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from folio import schemas
from folio.operators.corrections import search_corrections
from folio.plans import catalog_jobs as J

T0 = dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def corrected(searches, titles):
    books = Counter(w for t in titles for w in set(t.lower().split()))
    asked = defaultdict(set)
    for i, mode, text in searches:
        for w in (text or "").lower().split() if mode == "keyword" else ():
            asked[w].add(i)
    for w, ids in asked.items():
        if len(w) < 3 or any(w in t.lower() for t in titles):
            continue
        near = [(d, -n, t) for t, n in books.items() if (d := edits(w, t)) <= (1 if len(w) < 6 else 2)]
        if near:
            yield w, min(near)[2], min(near)[0], len(ids)


def test_corrections_match_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    # Made-up words of few letters, so that many are near each other.
    text = lambda n: " ".join("".join(rng.choices("abÉd\U00010428", k=rng.randint(1, 9))) for _ in range(n))
    titles = [text(3) for _ in range(70)] + ["x" * 300, ""]
    searches = [(i, rng.choice(["keyword"] * 4 + ["browse"]), text(2)) for i in range(150)]
    searches += [(500, "keyword", None), (501, "keyword", ""), (502, "keyword", "x" * 298 + "yy"), searches[0], searches[0]]
    names = [f.name for f in schemas.BOOKS.fields]
    rows = [tuple({"book_id": str(i), "book_title": t}.get(n) for n in names) for i, t in enumerate(titles)]
    books = spark.createDataFrame(rows, schemas.BOOKS)
    log = spark.createDataFrame([(i, "s", T0, mode, t) for i, mode, t in searches], schemas.KEYWORD_QUERIES)
    got = sorted(tuple(r) for r in search_corrections(log, books).collect())
    assert got == sorted(corrected(searches, titles))
    assert len(got) > 20
    assert search_corrections(log, books.limit(0)).count() == search_corrections(log.limit(0), books).count() == 0


def test_corrected_words_are_in_no_title(spark, sf001):
    found = J.search_corrections(spark, sf001).collect()
    titles = [r[0].lower() for r in J.read_catalog(spark, sf001).books.select("book_title").collect()]
    assert found and not [r.word for r in found if any(r.word in t for t in titles)]
