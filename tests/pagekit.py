"""Builds small landed-page tables for load tests.

All items here are made up for the tests; they only mimic the shape of
search-service replies.
"""

from __future__ import annotations

import datetime as dt
import json

from folio import schemas

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def item(book_id, title="T", authors=None, publisher=None, date=None, extra_vi=None, sale=None, **top):
    vi = {"title": title}
    if authors is not None:
        vi["authors"] = authors
    if publisher is not None:
        vi["publisher"] = publisher
    if date is not None:
        vi["publishedDate"] = date
    vi.update(extra_vi or {})
    out = {"kind": "books#volume", "volumeInfo": vi}
    if book_id is not None:
        out["id"] = book_id
    if sale is not None:
        out["saleInfo"] = sale
    out.update(top)
    return out


def body(items) -> str:
    return json.dumps({"kind": "books#volumes", "totalItems": len(items), "items": items})


def page(fetch_id, search_ord, key, start, items=None, raw=None, status=200, load_id=1, minutes=0):
    t = T0 + dt.timedelta(minutes=minutes)
    text = raw if raw is not None else (body(items) if items is not None else None)
    return (fetch_id, load_id, search_ord, key, start, 40, t, t, status, text)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.API_PAGES)


def topics_df(spark, rows):
    return spark.createDataFrame(
        [(o, k, m, T0) for o, k, m in rows], schemas.SEARCH_TOPICS
    )
