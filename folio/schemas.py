"""Declared schemas of the raw inputs and of the seven catalog tables.

Every read in the library passes one of these schemas, so nothing is inferred
and a stored table with other column names or types is refused.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampType()
RATING = T.DecimalType(3, 2)
PRICE = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw load input.
SEARCH_TOPICS = _struct(
    ("search_ord", L), ("search_key", S), ("max_results", I), ("created_at", TS)
)

API_PAGES = _struct(
    ("fetch_id", L), ("load_id", I), ("search_ord", L), ("search_key", S),
    ("start_index", I), ("max_results", I), ("fetched_at", TS), ("landed_at", TS),
    ("http_status", I), ("body", S),
)

KEYWORD_QUERIES = _struct(
    ("query_id", L), ("session_id", S), ("asked_at", TS), ("mode", S), ("query_text", S)
)

# Stored catalog.
BOOKS = _struct(
    ("book_id", S), ("search_key", S), ("book_title", S), ("book_subtitle", S),
    ("book_description", S), ("book_authors", S), ("categories", S),
    ("text_readingModes", B), ("image_readingModes", B), ("pageCount", I),
    ("language", S), ("publisher_id", L), ("publication_year", I),
    ("ratingsCount", I), ("averageRating", RATING), ("isEbook", B),
    ("amount_listPrice", PRICE), ("currencyCode_listPrice", S),
    ("amount_retailPrice", PRICE), ("currencyCode_retailPrice", S),
    ("buyLink", S), ("imageLinks", S), ("country", S), ("saleability", S),
)
PUBLISHERS = _struct(("publisher_id", L), ("publisher_name", S))
AUTHORS = _struct(("author_id", L), ("author_name", S))
CATEGORIES = _struct(("category_id", L), ("category_name", S))
BOOK_AUTHORS = _struct(("book_id", S), ("author_id", L))
BOOK_CATEGORIES = _struct(("book_id", S), ("category_id", L))
INDUSTRY_IDENTIFIERS = _struct(
    ("identifier_id", L), ("book_id", S), ("identifier_type", S), ("identifier_value", S)
)

CATALOG_TABLES: dict[str, T.StructType] = {
    "books": BOOKS,
    "publishers": PUBLISHERS,
    "authors": AUTHORS,
    "categories": CATEGORIES,
    "book_authors": BOOK_AUTHORS,
    "book_categories": BOOK_CATEGORIES,
    "industry_identifiers": INDUSTRY_IDENTIFIERS,
}

# Column limits of the stored catalog, in characters. An item whose text
# exceeds one of these cannot be stored and is rejected as too long.
MAX_BOOK_ID = 50
MAX_TITLE = 500
MAX_LANGUAGE = 10
MAX_CURRENCY = 3
MAX_COUNTRY = 50
MAX_SALEABILITY = 50
MAX_SEARCH_KEY = 255
MAX_IDENTIFIER_TYPE = 20
MAX_IDENTIFIER_VALUE = 50
# Dimension names longer than this get no dimension row and no link.
MAX_NAME = 255

# Numeric limits: averageRating is decimal(3,2), prices decimal(10,2).
RATING_LIMIT = 10
PRICE_LIMIT = 100_000_000

# Loader defaults for missing fields.
DEFAULT_TITLE = "NA"
DEFAULT_LIST = "NA"
DEFAULT_PUBLISHER = "Unknown"
DEFAULT_COUNTRY = "NA"
DEFAULT_SALEABILITY = "NA"
DEFAULT_IMAGE_LINKS = "{}"
YEAR_MIN, YEAR_MAX = 1800, 2024

# Paging of the search service.
DEFAULT_MAX_RESULTS = 500
PAGE_SIZE = 40
