"""DuckDB statements that state what validation, dedupe and the load report return.

They read ``api_pages`` and ``search_topics`` registered under their own
names, type every known JSON field with ``json_type``, and apply the same
rules in the same order as :mod:`folio.operators.clean`. Run 1 is used.
"""

from __future__ import annotations

from folio.operators.clean import FLAG_FIELDS, INTEGER_FIELDS, LIST_FIELDS, NUMBER_FIELDS, OBJECT_FIELDS, TEXT_FIELDS


def _t(path: str) -> str:
    return f"json_type(v, '{path}')"


def _wrong(path: str, allowed: str) -> str:
    return f"({_t(path)} IS NOT NULL AND {_t(path)} <> 'NULL' AND {_t(path)} NOT IN ({allowed}))"


def _elements(path: str) -> str:
    return f"COALESCE(json_extract(v, '{path}[*]'), [])"


def _len(path: str, n: int) -> str:
    return f"COALESCE(length(json_extract_string(v, '{path}')) > {n}, false)"


def _over(path: str, limit: int) -> str:
    x = f"TRY_CAST(json_extract_string(v, '{path}') AS DECIMAL(38,18))"
    return (f"({_t(path)} IS NOT NULL AND {_t(path)} <> 'NULL' AND "
            f"({x} IS NULL OR abs(round({x}, 2)) >= {limit}))")


_INTS = "'BIGINT', 'UBIGINT', 'HUGEINT'"
_SHAPE = " OR ".join(
    ["json_type(v) <> 'OBJECT'"]
    + [_wrong(p, "'VARCHAR'") for p in TEXT_FIELDS]
    + [_wrong(p, _INTS) for p in INTEGER_FIELDS]
    + [_wrong(p, _INTS + ", 'DOUBLE'") for p in NUMBER_FIELDS]
    + [_wrong(p, "'BOOLEAN'") for p in FLAG_FIELDS]
    + [_wrong(p, "'OBJECT'") for p in OBJECT_FIELDS]
    + [_wrong(p, "'ARRAY'") for p in LIST_FIELDS]
    + [f"len(list_filter({_elements(p)}, lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))) > 0"
       for p in ("$.volumeInfo.authors", "$.volumeInfo.categories")]
    + ["len(list_filter(" + _elements("$.volumeInfo.industryIdentifiers") + ", lambda x: json_type(x) <> 'OBJECT'"
       " OR (json_type(x, '$.type') NOT IN ('VARCHAR', 'NULL')) OR (json_type(x, '$.identifier') NOT IN ('VARCHAR', 'NULL')))) > 0"]
)
_NULL_ELEMENT = " OR ".join(
    f"len(list_filter({_elements(p)}, lambda x: json_type(x) = 'NULL')) > 0"
    for p in ("$.volumeInfo.authors", "$.volumeInfo.categories")
)
_TOO_LONG = " OR ".join(
    [_len("$.id", 50), _len("$.volumeInfo.title", 500), _len("$.volumeInfo.language", 10),
     _len("$.saleInfo.listPrice.currencyCode", 3), _len("$.saleInfo.retailPrice.currencyCode", 3),
     _len("$.saleInfo.country", 50), _len("$.saleInfo.saleability", 50), "length(search_key) > 255",
     "len(list_filter(" + _elements("$.volumeInfo.industryIdentifiers") + ", lambda x: "
     "COALESCE(length(json_extract_string(x, '$.type')) > 20, false) OR "
     "COALESCE(length(json_extract_string(x, '$.identifier')) > 50, false))) > 0"]
)
_OVERFLOW = " OR ".join(
    [_over("$.volumeInfo.averageRating", 10), _over("$.saleInfo.listPrice.amount", 100000000),
     _over("$.saleInfo.retailPrice.amount", 100000000)]
)

VALIDATED_CTE = f"""
run AS (SELECT DISTINCT * FROM api_pages WHERE load_id = 1),
usable AS (
  SELECT * FROM run WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
),
eff AS (
  SELECT search_ord, start_index, arg_max(search_key, (fetched_at, fetch_id)) AS search_key,
         arg_max(body, (fetched_at, fetch_id)) AS body
  FROM usable GROUP BY 1, 2
),
arr AS (
  SELECT search_ord, start_index, search_key, json_extract(body, '$.items') AS items,
         unnest(range(CAST(json_array_length(json_extract(body, '$.items')) AS BIGINT))) AS i
  FROM eff WHERE json_type(body, '$.items') = 'ARRAY'
),
it AS (
  SELECT search_ord, start_index, search_key, CAST(i AS INTEGER) AS item_pos,
         json_extract(items, '$[' || i || ']') AS v
  FROM arr
),
validated AS (
  SELECT search_ord, start_index, item_pos, search_key,
         CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN json_extract_string(v, '$.id') END AS book_id,
         CASE WHEN {_SHAPE} THEN 'shape'
              WHEN json_extract_string(v, '$.id') IS NULL OR json_extract_string(v, '$.id') = '' THEN 'no_id'
              WHEN {_NULL_ELEMENT} THEN 'null_element'
              WHEN {_TOO_LONG} THEN 'too_long'
              WHEN {_OVERFLOW} THEN 'overflow'
         END AS reject_reason
  FROM it
)
"""

VALIDATE_ITEMS_SQL = f"""
WITH {VALIDATED_CTE}
SELECT search_ord, start_index, item_pos, book_id, reject_reason FROM validated
"""

DEDUPE_ITEMS_SQL = f"""
WITH {VALIDATED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY search_ord, start_index, item_pos) AS r,
         COUNT(*) OVER (PARTITION BY book_id) AS copies
  FROM validated WHERE reject_reason IS NULL
)
SELECT book_id, search_ord, search_key, start_index, item_pos, copies FROM ranked WHERE r = 1
"""

LOAD_REPORT_SQL = f"""
WITH {VALIDATED_CTE},
per AS (
  SELECT search_ord,
         COUNT(*) FILTER (WHERE reject_reason IS NULL) AS valid,
         COUNT(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected
  FROM validated GROUP BY 1
),
won AS (
  SELECT search_ord, COUNT(*) AS imported FROM (
    SELECT search_ord, row_number() OVER (PARTITION BY book_id ORDER BY search_ord, start_index, item_pos) AS r
    FROM validated WHERE reject_reason IS NULL
  ) WHERE r = 1 GROUP BY 1
)
SELECT t.search_ord, t.search_key, COALESCE(w.imported, 0) AS imported,
       COALESCE(p.valid, 0) - COALESCE(w.imported, 0) AS duplicates, COALESCE(p.rejected, 0) AS rejected
FROM search_topics t LEFT JOIN per p ON t.search_ord = p.search_ord LEFT JOIN won w ON t.search_ord = w.search_ord
"""

REJECT_SUMMARY_SQL = f"""
WITH {VALIDATED_CTE}
SELECT search_ord, search_key, reject_reason, COUNT(*) AS items, COUNT(DISTINCT book_id) AS distinct_ids
FROM validated WHERE reject_reason IS NOT NULL GROUP BY 1, 2, 3
"""

TOPIC_OVERLAP_SQL = f"""
WITH {VALIDATED_CTE},
v AS (SELECT DISTINCT search_ord, book_id FROM validated WHERE reject_reason IS NULL),
k AS (SELECT search_ord, MIN(search_key) AS search_key FROM validated WHERE reject_reason IS NULL GROUP BY 1)
SELECT a.search_ord AS ord_a, b.search_ord AS ord_b, ka.search_key AS key_a, kb.search_key AS key_b,
       COUNT(*) AS shared
FROM v a JOIN v b ON a.book_id = b.book_id AND a.search_ord < b.search_ord
JOIN k ka ON ka.search_ord = a.search_ord JOIN k kb ON kb.search_ord = b.search_ord
GROUP BY 1, 2, 3, 4
"""
