"""Properties of a load on random small pages: unique keys, resolving links, balanced counts, stable results."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pagekit import item, page, pages_df, topics_df
from pyspark.sql import functions as F

from folio.operators import clean as C
from folio.operators import normalize as N
from folio.plans import load as L

# Made-up volume ids and names; a small alphabet makes repeats and case variants likely.
ids = st.sampled_from(["a", "b", "c", "A", "d-1", "", None])
names = st.sampled_from(["José", "jose", "JOSE", "jose ", "Ann", "", "Bo"])
items = st.builds(
    lambda i, authors, pub, bad: item(i, authors=authors, publisher=pub,
                                      extra_vi={"pageCount": "x"} if bad else None),
    ids, st.lists(st.one_of(names, st.none()), max_size=3), st.one_of(names, st.none()), st.booleans(),
)
topic_pages = st.lists(st.lists(items, max_size=4), min_size=1, max_size=3)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(topic_pages, min_size=1, max_size=3))
def test_load_properties(spark, topics):
    rows, fid = [], 0
    for ord_, pages in enumerate(topics):
        for p, its in enumerate(pages):
            fid += 1
            rows.append(page(fid, ord_, f"topic {ord_}", p * 40, its))
    df = pages_df(spark, rows)
    run = L.prepare_run(df, 1)
    kept = run.kept
    ids_ = [r.book_id for r in kept.select("book_id").collect()]
    assert len(ids_) == len(set(ids_))
    authors = run.authors
    links = N.link_authors(kept, authors)
    assert links.join(authors, "author_id", "left_anti").count() == 0
    assert links.select("book_id").subtract(kept.select("book_id")).count() == 0
    topics_t = topics_df(spark, [(o, f"topic {o}", 40) for o in range(len(topics))])
    rep = N.load_report(topics_t, run.validated, kept).agg(
        F.sum("imported"), F.sum("duplicates"), F.sum("rejected")
    ).collect()[0]
    assert sum(x or 0 for x in rep) == run.validated.count()
    assert (rep[0] or 0) == kept.count()
    again = L.prepare_run(df.repartition(3), 1)
    left = sorted(tuple(r) for r in C.dedupe_items(kept).collect())
    right = sorted(tuple(r) for r in C.dedupe_items(again.kept).collect())
    assert left == right
    names_a = sorted(r.author_name for r in authors.collect())
    names_b = sorted(r.author_name for r in again.authors.collect())
    assert names_a == names_b
