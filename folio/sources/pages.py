"""Page plans and landed pages.

``plan_pages`` lists the requests for each topic, and ``scan_items`` reads
landed pages back and lists the items they carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio import schemas
from folio.operators.clean import has_odd_type


def read_topics(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.SEARCH_TOPICS).parquet(f"{root}/search_topics.parquet")


def read_pages(spark: SparkSession, root: str, table: str = "api_pages") -> DataFrame:
    """Landed pages; lets the session parse bodies in which a key is repeated."""
    accept_repeated_keys(spark)
    return spark.read.schema(schemas.API_PAGES).parquet(f"{root}/{table}.parquet")


def accept_repeated_keys(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def plan_pages(
    topics: DataFrame,
    default_max_results: int = schemas.DEFAULT_MAX_RESULTS,
    page_size: int = schemas.PAGE_SIZE,
) -> DataFrame:
    """One row per result page to request for each topic.

    Offsets run 0, page_size, ... below the topic's ``max_results`` (NULL
    means the default; 0 or less gives no page); the last page asks only for
    what remains.
    """
    m = F.coalesce(F.col("max_results"), F.lit(default_max_results))
    return (
        topics.where(m > 0)
        .select(
            "search_ord", "search_key", m.alias("_m"),
            F.explode(F.sequence(F.lit(0), m - 1, F.lit(page_size))).alias("start_index"),
        )
        .select(
            "search_ord", "search_key", F.col("start_index").cast("int"),
            F.least(F.lit(page_size), F.col("_m") - F.col("start_index")).cast("int").alias("page_len"),
        )
    )


PLAN_PAGES_SQL = """
SELECT t.search_ord, t.search_key, CAST(s.start_index AS INTEGER) AS start_index,
       CAST(LEAST(40, COALESCE(t.max_results, 500) - s.start_index) AS INTEGER) AS page_len
FROM search_topics t, LATERAL (SELECT unnest(range(0, COALESCE(t.max_results, 500), 40)) AS start_index) s
WHERE COALESCE(t.max_results, 500) > 0
"""


def parsed_object(body: Column) -> Column:
    """A reply body as a VARIANT; NULL unless the whole text is one JSON object.

    The text is parsed as the only element of a list, so anything after the
    object makes it unusable. Of repeated keys the last value counts.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    alone = F.regexp_like(body, F.lit(r"\A[ \t\n\r]*\{")) & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def effective_pages(pages: DataFrame, load_id: int | None) -> DataFrame:
    """The copy of each page of a run that the load uses; without ``load_id``, of every run.

    Among a page's attempts with status 200 whose body is a JSON object, the
    latest by ``fetched_at`` then ``fetch_id``; identical landed copies
    collapse. Bodies are parsed after the one shuffle by page, into a VARIANT
    column ``doc``. Unusable copies rank last and leave after the ranking, so
    no filter on ``doc`` makes Spark parse a body a second time.
    """
    candidates = pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    page = ["search_ord", "start_index"]
    if load_id is None:
        page.append("load_id")
    else:
        candidates = candidates.where(F.col("load_id") == load_id)
    docs = candidates.repartition("search_ord", "start_index").select(
        "load_id", "fetch_id", "search_ord", "search_key", "start_index", "fetched_at",
        parsed_object(F.col("body")).alias("doc"),
    )
    w = Window.partitionBy(*page).orderBy(
        F.col("doc").isNull(), F.desc("fetched_at"), F.desc("fetch_id"))
    first = docs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return first.where(F.col("doc").isNotNull()).drop("_rank")


def scan_item_variants(pages: DataFrame, load_id: int | None) -> DataFrame:
    """Items of the effective pages of a run, or of all runs, as VARIANT values with their position."""
    return items_of(effective_pages(pages, load_id))


def items_of(eff: DataFrame, *keep: str) -> DataFrame:
    """The items of effective pages; ``keep`` names further page columns to carry along.

    ``odd_page`` tells whether an item of the page may have a field of the wrong type.
    """
    items = F.try_variant_get("doc", "$.items", "array<variant>")
    return eff.withColumn("odd_page", has_odd_type(F.col("doc"))).select(
        F.col("load_id").cast("int").alias("load_id"), "search_ord", "search_key",
        "start_index", *keep, "odd_page", F.posexplode(items).alias("item_pos", "v"),
    ).withColumn("item_pos", F.col("item_pos").cast("int"))


def scan_items(pages: DataFrame, load_id: int = 1) -> DataFrame:
    """Every item of a run's landed pages, in arrival order, as compact JSON text."""
    return (
        scan_item_variants(pages, load_id)
        .select(
            "load_id", "search_ord", "search_key", "start_index", "item_pos",
            F.coalesce(F.to_json("v"), F.lit("null")).alias("item"),
        )
        .orderBy("search_ord", "start_index", "item_pos")
    )
