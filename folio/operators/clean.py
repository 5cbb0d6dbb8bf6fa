"""Validation, parsing and de-duplication of scanned items.

Items arrive as VARIANT values (parsed once from the landed page bodies).
Every check below is a built-in expression on that value, so validating and
parsing a whole load run is one narrow stage with no Python. An item's known
fields are read in one go, cast to the types of a valid item. As a cast also
takes values of other JSON types, ``schema_of_variant`` tells those apart.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio import schemas as S

REASONS = ("shape", "no_id", "null_element", "too_long", "overflow")

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# Known text fields of an item, by JSON path.
TEXT_FIELDS = [
    "$.id",
    "$.volumeInfo.title", "$.volumeInfo.subtitle", "$.volumeInfo.description",
    "$.volumeInfo.publisher", "$.volumeInfo.publishedDate", "$.volumeInfo.language",
    "$.saleInfo.country", "$.saleInfo.saleability", "$.saleInfo.buyLink",
    "$.saleInfo.listPrice.currencyCode", "$.saleInfo.retailPrice.currencyCode",
]
INTEGER_FIELDS = ["$.volumeInfo.pageCount", "$.volumeInfo.ratingsCount"]
NUMBER_FIELDS = ["$.volumeInfo.averageRating", "$.saleInfo.listPrice.amount", "$.saleInfo.retailPrice.amount"]
FLAG_FIELDS = ["$.volumeInfo.readingModes.text", "$.volumeInfo.readingModes.image", "$.saleInfo.isEbook"]
OBJECT_FIELDS = [
    "$.volumeInfo", "$.saleInfo", "$.volumeInfo.readingModes", "$.volumeInfo.imageLinks",
    "$.saleInfo.listPrice", "$.saleInfo.retailPrice",
]
LIST_FIELDS = ["$.volumeInfo.authors", "$.volumeInfo.categories", "$.volumeInfo.industryIdentifiers"]

# The known fields of an item, with the types they have in a valid one.
ITEM_TYPE = (
    "struct<id: string, "
    "volumeInfo: struct<title: string, subtitle: string, description: string, publisher: string, publishedDate: string, "
    "language: string, pageCount: bigint, ratingsCount: bigint, averageRating: decimal(38,18), "
    "readingModes: struct<text: boolean, image: boolean>, imageLinks: variant, authors: array<string>, "
    "categories: array<string>, industryIdentifiers: array<struct<type: string, identifier: string>>>, "
    "saleInfo: struct<country: string, saleability: string, buyLink: string, isEbook: boolean, "
    "listPrice: struct<amount: decimal(38,18), currencyCode: string>, "
    "retailPrice: struct<amount: decimal(38,18), currencyCode: string>>>"
)


def _unlike(paths: list[str], types: str) -> str:
    """A pattern for a field of these names, at any depth of a type's text, that has none of ``types``."""
    names = sorted({path.rsplit(".", 1)[1] for path in paths})
    return f"(?:{'|'.join(names)}): (?!VOID|{types})"


# Found in the type of every object that has a known field of the wrong type, or a number that may not fit a decimal.
# It may also be found in others, such as those with an unknown field of the same name. The type of a list of objects
# covers all of them, so that one look at a page's type clears most items.
ODD_TYPE = "[< ](?:" + "|".join([
    _unlike([*TEXT_FIELDS, "$.type", "$.identifier"], "STRING"),
    _unlike(INTEGER_FIELDS, "BIGINT"),
    _unlike(NUMBER_FIELDS, r"BIGINT|DECIMAL\((?:1?[0-9],|20,|21,[1-9]|22,(?:[2-9]|1[0-9]))"),
    _unlike(FLAG_FIELDS, "BOOLEAN"),
    _unlike(OBJECT_FIELDS, "OBJECT<"),
    _unlike(LIST_FIELDS[:2], "ARRAY<(?:STRING|VOID)>"),
    _unlike(LIST_FIELDS[2:], "ARRAY<(?:OBJECT<|VOID>)"),
]) + ")"

# Columns that hold the opened objects and lists of an item, so that each is searched once for its fields.
OPENED = {
    "$": "_item", "$.volumeInfo": "_info", "$.saleInfo": "_sale", "$.volumeInfo.readingModes": "_modes",
    "$.volumeInfo.imageLinks": "_links", "$.saleInfo.listPrice": "_list", "$.saleInfo.retailPrice": "_retail",
}
OPENED_LISTS = dict(zip(LIST_FIELDS, ["_authors", "_categories", "_identifiers"], strict=True))


def _sub(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """JSON type name of a VARIANT: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID, ... or NULL if absent."""
    return F.schema_of_variant(v)


def has_odd_type(v: Column) -> Column:
    """Whether an item, or any item of a page, may have a known field of the wrong type."""
    return F.coalesce(F.regexp_like(json_type(v), F.lit(ODD_TYPE)), F.lit(True))


def _present(t: Column) -> Column:
    """A field counts as present when it exists and is not JSON null."""
    return t.isNotNull() & (t != "VOID")


def _is_number(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def _field(path: str) -> Column:
    """A known field of an opened item, as a VARIANT."""
    holder, key = path.rsplit(".", 1)
    return F.col(f"{OPENED[holder]}.{key}")


def _wrong_type(path: str, pred) -> Column:
    t = json_type(_field(path))
    return _present(t) & ~pred(t)


def _not_opened(path: str, name: str) -> Column:
    """Whether a field is there, but is not the object or list it was opened as."""
    return _field(path).isNotNull() & ~F.is_variant_null(_field(path)) & F.col(name).isNull()


def _elements(path: str) -> Column:
    return F.coalesce(F.col(OPENED_LISTS[path]), F.array().cast("array<variant>"))


def opened(items: DataFrame, item: str | Column = "v") -> DataFrame:
    """Items with the columns of ``OPENED`` and ``OPENED_LISTS``, NULL where a field is missing or of another type."""
    known = TEXT_FIELDS + INTEGER_FIELDS + NUMBER_FIELDS + FLAG_FIELDS + OBJECT_FIELDS + LIST_FIELDS
    for path, name in OPENED.items():
        keys = [p.rsplit(".", 1)[1] for p in known if p.rsplit(".", 1)[0] == path] or ["thumbnail"]
        fields = ", ".join(f"{key}: variant" for key in keys)
        items = items.withColumn(name, F.try_variant_get(item if path == "$" else _field(path), "$", f"struct<{fields}>"))
    return items.withColumns({n: F.try_variant_get(_field(p), "$", "array<variant>") for p, n in OPENED_LISTS.items()})


def _is_json_null(e: Column) -> Column:
    return e.isNull() | F.is_variant_null(e)


def _not_text_member(path: str):
    def check(e: Column) -> Column:
        t = F.schema_of_variant(_sub(e, path))
        return _present(t) & (t != "STRING")

    return check


def shape_error() -> Column:
    """True when an opened item, a known nested object, a field or a list element has the wrong JSON type."""
    checks = [F.col("_item").isNull()]
    checks += [_wrong_type(p, lambda t: t == "STRING") for p in TEXT_FIELDS]
    checks += [_wrong_type(p, lambda t: t.isin(*INTEGER_TYPES)) for p in INTEGER_FIELDS]
    checks += [_wrong_type(p, _is_number) for p in NUMBER_FIELDS]
    checks += [_wrong_type(p, lambda t: t == "BOOLEAN") for p in FLAG_FIELDS]
    checks += [_not_opened(p, OPENED[p]) for p in OBJECT_FIELDS]
    checks += [_not_opened(p, OPENED_LISTS[p]) for p in LIST_FIELDS]
    for p in ("$.volumeInfo.authors", "$.volumeInfo.categories"):
        checks.append(F.exists(
            _elements(p), lambda e: ~_is_json_null(e) & (F.schema_of_variant(e) != "STRING")
        ))
    ids = _elements("$.volumeInfo.industryIdentifiers")
    checks.append(F.exists(ids, lambda e: ~F.schema_of_variant(e).startswith("OBJECT")))
    for field in ("type", "identifier"):
        checks.append(F.exists(ids, _not_text_member(f"$.{field}")))
    out = checks[0]
    for c in checks[1:]:
        out = out | F.coalesce(c, F.lit(False))
    return F.coalesce(out, F.lit(True))


def _known(path: str) -> Column:
    """A known field of an item, as the type of a valid one."""
    return F.col(path.replace("$", "_known"))


def _too_long(c: Column, limit: int) -> Column:
    return F.coalesce(F.length(c) > limit, F.lit(False))


def _overflows(path: str, limit: int) -> Column:
    """Whether a number is too large for its column; one too large for any decimal is NULL in ``_known``."""
    x = _known(path)
    return F.coalesce(F.abs(F.round(x, 2)) >= limit, _present(json_type(_field(path))))


def reject_reason(search_key: Column) -> Column:
    """First reason an item of ``_judged`` cannot be stored, or NULL when it can."""
    ids = _known("$.volumeInfo.industryIdentifiers")
    shape = F.when(F.col("_odd"), shape_error()).otherwise(F.lit(False)) | F.coalesce(F.exists(ids, F.isnull), F.lit(False))
    no_id = _known("$.id").isNull() | (_known("$.id") == "")
    null_element = reduce(or_, [F.coalesce(F.exists(_known(p), F.isnull), F.lit(False)) for p in LIST_FIELDS[:2]])
    too_long = (
        _too_long(_known("$.id"), S.MAX_BOOK_ID)
        | _too_long(_known("$.volumeInfo.title"), S.MAX_TITLE)
        | _too_long(_known("$.volumeInfo.language"), S.MAX_LANGUAGE)
        | _too_long(_known("$.saleInfo.listPrice.currencyCode"), S.MAX_CURRENCY)
        | _too_long(_known("$.saleInfo.retailPrice.currencyCode"), S.MAX_CURRENCY)
        | _too_long(_known("$.saleInfo.country"), S.MAX_COUNTRY)
        | _too_long(_known("$.saleInfo.saleability"), S.MAX_SALEABILITY)
        | _too_long(search_key, S.MAX_SEARCH_KEY)
        | F.coalesce(F.exists(ids, lambda e: _too_long(e["type"], S.MAX_IDENTIFIER_TYPE)), F.lit(False))
        | F.coalesce(F.exists(ids, lambda e: _too_long(e["identifier"], S.MAX_IDENTIFIER_VALUE)), F.lit(False))
    )
    overflow = (
        _overflows("$.volumeInfo.averageRating", S.RATING_LIMIT)
        | _overflows("$.saleInfo.listPrice.amount", S.PRICE_LIMIT)
        | _overflows("$.saleInfo.retailPrice.amount", S.PRICE_LIMIT)
    )
    return (
        F.when(shape, "shape")
        .when(no_id, "no_id")
        .when(null_element, "null_element")
        .when(too_long, "too_long")
        .when(overflow, "overflow")
    )


def _judged(items: DataFrame) -> DataFrame:
    """Scanned items with ``_known`` (their known fields), ``book_id`` and ``reject_reason``.

    Only items of an odd type, or no objects, are opened to look at the JSON type of each field. Items may come with
    ``odd_page``, which is false if no item of their page has an odd type.
    """
    columns = [c for c in items.columns if c != "odd_page"]
    rows = items.withColumn("_known", F.try_variant_get("v", "$", ITEM_TYPE))
    odd = has_odd_type(F.col("v"))
    if "odd_page" in items.columns:
        odd = F.when(F.col("odd_page"), odd).otherwise(F.lit(False))
    rows = rows.withColumn("_odd", F.col("_known").isNull() | odd)
    rows = opened(rows, F.when(F.col("_odd"), F.col("v")))
    book_id = F.when(~F.col("_odd") | (json_type(_field("$.id")) == "STRING"), _known("$.id"))
    return rows.select(
        *columns, "_known", book_id.alias("book_id"), reject_reason(F.col("search_key")).alias("reject_reason"))


def validate(items: DataFrame) -> DataFrame:
    """Scanned items with ``book_id`` (the id when it is a JSON string) and ``reject_reason``."""
    return _judged(items).drop("_known")


def validate_items(items: DataFrame) -> DataFrame:
    """Per scanned item: its key, ``book_id`` and the first ``reject_reason`` (NULL if valid)."""
    return validate(items).select("search_ord", "start_index", "item_pos", "book_id", "reject_reason")


VERDICT_COLUMNS = ["load_id", "search_ord", "search_key", "start_index", "item_pos", "book_id", "reject_reason", "item"]


def verdicts(validated: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Every item's key and verdict, with the item's text if it is rejected.

    ``keep`` names extra input columns to carry along.
    """
    text = F.when(F.col("reject_reason").isNotNull(), F.coalesce(F.to_json("v"), F.lit("null")))
    return validated.select(*VERDICT_COLUMNS[:-1], text.alias("item"), *keep)


def quarantine(validated: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Rejected items with their reason and item text, for the quarantine table."""
    return verdicts(validated.where(F.col("reject_reason").isNotNull()), keep)


def _display_list(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.array_join(arr, ", ")).otherwise(F.lit(S.DEFAULT_LIST))


def _year(date_text: Column) -> Column:
    head = F.substring_index(date_text, "-", 1)
    y = F.when(F.regexp_like(head, F.lit(r"\A0*[0-9]{1,9}\z")), head.cast("int"))
    return F.when(y.between(S.YEAR_MIN, S.YEAR_MAX), y)


def _flag(path: str) -> Column:
    return F.coalesce(_known(path), F.lit(False))


def _money(path: str, dtype: str) -> Column:
    """Exact amount rounded half away from zero; never fails (validation rejects overflow first)."""
    return F.round(_known(path), 2).try_cast(dtype)


def parse_columns() -> list[Column]:
    """Flat book columns of a valid item, from ``_known``, with the loader's defaults for missing fields."""
    authors = F.coalesce(_known("$.volumeInfo.authors"), F.array().cast("array<string>"))
    cats = F.coalesce(_known("$.volumeInfo.categories"), F.array().cast("array<string>"))
    links = _known("$.volumeInfo.imageLinks")
    identifiers = F.transform(_known("$.volumeInfo.industryIdentifiers"), lambda e: F.struct(
        e["type"].alias("identifier_type"), e["identifier"].alias("identifier_value")))
    return [
        _known("$.id").alias("book_id"),
        F.coalesce(_known("$.volumeInfo.title"), F.lit(S.DEFAULT_TITLE)).alias("book_title"),
        _known("$.volumeInfo.subtitle").alias("book_subtitle"),
        _known("$.volumeInfo.description").alias("book_description"),
        _display_list(authors).alias("book_authors"),
        _display_list(cats).alias("categories"),
        _flag("$.volumeInfo.readingModes.text").alias("text_readingModes"),
        _flag("$.volumeInfo.readingModes.image").alias("image_readingModes"),
        _known("$.volumeInfo.pageCount").try_cast("int").alias("pageCount"),
        _known("$.volumeInfo.language").alias("language"),
        F.lit(None).cast("bigint").alias("publisher_id"),
        _year(_known("$.volumeInfo.publishedDate")).alias("publication_year"),
        F.coalesce(_known("$.volumeInfo.ratingsCount").try_cast("int"), F.lit(0)).alias("ratingsCount"),
        _money("$.volumeInfo.averageRating", "decimal(3,2)").alias("averageRating"),
        _flag("$.saleInfo.isEbook").alias("isEbook"),
        _money("$.saleInfo.listPrice.amount", "decimal(10,2)").alias("amount_listPrice"),
        _known("$.saleInfo.listPrice.currencyCode").alias("currencyCode_listPrice"),
        _money("$.saleInfo.retailPrice.amount", "decimal(10,2)").alias("amount_retailPrice"),
        _known("$.saleInfo.retailPrice.currencyCode").alias("currencyCode_retailPrice"),
        _known("$.saleInfo.buyLink").alias("buyLink"),
        F.when(~_is_json_null(links), F.to_json(links)).otherwise(F.lit(S.DEFAULT_IMAGE_LINKS)).alias("imageLinks"),
        F.coalesce(_known("$.saleInfo.country"), F.lit(S.DEFAULT_COUNTRY)).alias("country"),
        F.coalesce(_known("$.saleInfo.saleability"), F.lit(S.DEFAULT_SALEABILITY)).alias("saleability"),
        F.coalesce(_known("$.volumeInfo.publisher"), F.lit(S.DEFAULT_PUBLISHER)).alias("publisher_name"),
        authors.alias("author_list"),
        cats.alias("category_list"),
        F.coalesce(identifiers, F.array().cast("array<struct<identifier_type: string, identifier_value: string>>")).alias("identifier_list"),
    ]


BOOK_COLUMNS = [f.name for f in S.BOOKS.fields]
PARSED_COLUMNS = ["search_ord", "start_index", "item_pos"] + BOOK_COLUMNS + ["publisher_name"]
LIST_COLUMNS = ["author_list", "category_list", "identifier_list"]


def parse(validated: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Valid items as flat book rows, keeping the raw author, category and identifier lists.

    ``keep`` names extra input columns to carry along.
    """
    place = ["load_id", "search_ord", "search_key", "start_index", "item_pos", *keep]
    valid = validated.where(F.col("reject_reason").isNull())
    return valid.select(*place, F.try_variant_get("v", "$", ITEM_TYPE).alias("_known")).select(*place, *parse_columns())


def settle(items: DataFrame) -> DataFrame:
    """Scanned items as ``verdicts`` has them, with the book columns that ``parse`` gives to valid ones.

    This is what a load stores of its items: valid ones need their JSON no more.
    """
    return verdicts(_judged(items), ["_known"]).select(*VERDICT_COLUMNS, *parse_columns()[1:])


def accepted(settled: DataFrame) -> DataFrame:
    """The valid ones of settled items, as ``parse`` has them."""
    return settled.where(F.col("reject_reason").isNull()).drop("reject_reason", "item")


def rejected(settled: DataFrame) -> DataFrame:
    """The rejected ones of settled items, as ``quarantine`` has them."""
    return settled.where(F.col("reject_reason").isNotNull()).select(*VERDICT_COLUMNS)


def parse_items(validated: DataFrame) -> DataFrame:
    """Valid items as flat rows with the books columns, in the published column order."""
    return parse(validated).select(*PARSED_COLUMNS)


ARRIVAL = ["search_ord", "start_index", "item_pos"]


def dedupe(parsed: DataFrame, columns: list[str] | None = None, keys: tuple[str, ...] = ("book_id",)) -> DataFrame:
    """One row per volume id: the parsed row of its first valid arrival, and its copy count.

    For items of several runs, ``keys`` has ``load_id`` as well.

    ``columns`` names the parsed columns the caller needs (default: all);
    only those are sorted and shuffled.

    A ``min`` over a struct led by the arrival key picks the winner. It is an
    ordinary aggregate, so each map task combines its copies of a volume
    before the shuffle and a very frequent volume costs one row per task.
    """
    payload = [c for c in columns or parsed.columns if c not in (*keys, *ARRIVAL)]
    first = F.min(F.struct(*ARRIVAL, *payload)).alias("w")
    agg = parsed.groupBy(*keys).agg(first, F.count(F.lit(1)).alias("copies"))
    return agg.select(*keys, "copies", *[F.col(f"w.{c}").alias(c) for c in ARRIVAL + payload])


def dedupe_items(kept: DataFrame) -> DataFrame:
    return kept.select("book_id", "search_ord", "search_key", "start_index", "item_pos", "copies")
