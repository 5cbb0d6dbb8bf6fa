"""Keeping the stored catalog current as landed pages stream in.

Pages land out of fetch order and days late, so a micro-batch may change
which copy of a page counts, and with it which copy of a volume arrives
first. Each micro-batch therefore:

1. stores its usable page copies (key and fetch rank only) and the items they
   carry, valid ones partitioned by a hash of the volume, rejected ones by a
   hash of the page;
2. finds the volumes held by any stored copy of the pages it touched;
3. works out those volumes again from the items of each page's current copy
   (latest ``fetched_at``, then ``fetch_id``): the newest run that keeps a
   volume gives its version, in that run the first valid arrival;
4. replaces those volumes in the seven catalog tables, and the rejects of the
   touched pages in the quarantine, as one new committed version.

Once every landed row is processed, the books equal those of a run-by-run
merge of the whole table. Progress is checkpointed, and a batch that runs
again replaces what its earlier attempt stored, so a stopped stream resumes
without loss or doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from folio import schemas
from folio.operators import clean as C
from folio.plans import load as L
from folio.sources import storage
from folio.sources.catalog_io import conform
from folio.sources.pages import accept_repeated_keys, parsed_object
from folio.streaming.common import batch_path, read_batches, read_table_stream

PAGE = ["load_id", "search_ord", "start_index"]
RANK = ["fetched_at", "fetch_id"]

COPY = T.StructType([
    T.StructField("load_id", T.IntegerType()), T.StructField("search_ord", T.LongType()),
    T.StructField("start_index", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("fetch_id", T.LongType()),
])
HELD = T.StructType([*COPY.fields, T.StructField("book_id", T.StringType())])
NAMES = T.ArrayType(T.StringType())
ITEM = T.StructType([
    *COPY.fields, T.StructField("item_pos", T.IntegerType()), *schemas.BOOKS.fields,
    T.StructField("publisher_name", T.StringType()),
    T.StructField("author_list", NAMES), T.StructField("category_list", NAMES),
    T.StructField("identifier_list", T.ArrayType(T.StructType([
        T.StructField("identifier_type", T.StringType()), T.StructField("identifier_value", T.StringType()),
    ]))),
])
REJECT = T.StructType([
    *COPY.fields, T.StructField("item_pos", T.IntegerType()), T.StructField("search_key", T.StringType()),
    T.StructField("book_id", T.StringType()), T.StructField("reject_reason", T.StringType()),
    T.StructField("item", T.StringType()),
])


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Landed pages with their parsed bodies as ``doc``: NULL unless the status is 200 and the body a JSON object."""
    doc = F.when(F.col("http_status") == 200, parsed_object(F.col("body")))
    return pages.select(*PAGE, *RANK, "search_key", doc.alias("doc"))


def validated_items(parsed: DataFrame) -> DataFrame:
    """Items of the usable copies among parsed pages, each with its verdict."""
    items = parsed.withColumn("odd_page", C.has_odd_type(F.col("doc"))).select(
        *PAGE, *RANK, "search_key", "odd_page",
        F.posexplode(F.try_variant_get("doc", "$.items", "array<variant>")).alias("item_pos", "v"),
    )
    return C.validate(items.withColumn("item_pos", F.col("item_pos").cast("int")))


def usable_copies(parsed: DataFrame) -> DataFrame:
    """Key and fetch rank of the copies with a usable body."""
    return parsed.where(F.col("doc").isNotNull()).select(*[f.name for f in COPY.fields])


def current_copies(copies: DataFrame) -> DataFrame:
    """The copy of each page that counts."""
    best = copies.groupBy(*PAGE).agg(F.max(F.struct(*RANK)).alias("b"))
    return best.select(*PAGE, "b.fetched_at", "b.fetch_id")


def kept_books(items: DataFrame, copies: DataFrame) -> DataFrame:
    """Per volume, the first valid arrival in the newest run that keeps it."""
    current = items.join(current_copies(copies), [*PAGE, *RANK], "left_semi")
    payload = [f.name for f in ITEM.fields if f.name not in ("book_id", "load_id", *C.ARRIVAL, *RANK)]
    newest = F.min(F.struct((-F.col("load_id")).alias("_age"), *C.ARRIVAL, "load_id", *payload)).alias("w")
    return current.groupBy("book_id").agg(newest).select("book_id", "w.*").drop("_age")


def _bucket(cols: list[str], buckets: int):
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def start(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None, buckets: int = 64,
) -> StreamingQuery:
    """Start the stream over ``<source>/api_pages.parquet``; the catalog is kept at ``<out>/catalog``.

    What is stored between micro-batches is hash-partitioned into ``buckets``
    by page or by volume, so a micro-batch reads only the buckets it touches;
    only those bucket numbers (at most ``buckets`` integers) reach Spark's
    driver. Each micro-batch writes the catalog anew, so give a large catalog
    few large micro-batches.
    """
    accept_repeated_keys(spark)
    pages = read_table_stream(
        spark, source, "api_pages", schemas.API_PAGES, max_files_per_trigger=max_files_per_trigger
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def store(df: DataFrame, name: str, key: list[str]) -> None:
            parts = df.withColumn("bucket", _bucket(key, buckets)).write.mode("overwrite").partitionBy("bucket")
            parts.parquet(batch_path(out, name, batch_id))

        def stored(name: str, schema: T.StructType, keys: DataFrame, key: list[str]) -> DataFrame:
            """Stored rows of the given keys, read from their buckets only."""
            wanted = [r[0] for r in keys.select(_bucket(key, buckets)).distinct().collect()]
            full = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
            rows = read_batches(session, out, name, full).where(F.col("bucket").isin(wanted))
            return rows.drop("batch", "bucket").join(keys, key, "left_semi")

        with storage.staging(session, out) as stage:
            landed = stage("landed", parsed_pages(batch.dropDuplicates(["fetch_id"])))
            validated = stage("validated", validated_items(landed))
            valid = stage("valid", conform(C.parse(validated, keep=RANK), ITEM))
            store(usable_copies(landed), "copies", PAGE)
            store(valid.select(*[f.name for f in HELD.fields]), "held", PAGE)
            store(valid, "items", ["book_id"])
            rejected = C.quarantine(validated, keep=RANK)
            store(conform(rejected, REJECT), "rejects", PAGE)

            touched = landed.select(*PAGE).distinct()
            books = stage("books", stored("held", HELD, touched, PAGE).select("book_id").distinct())
            mine = stage("items", stored("items", ITEM, books, ["book_id"]).dropDuplicates(["fetch_id", "item_pos"]))
            copies = stored("copies", COPY, mine.select(*PAGE).distinct(), PAGE)
            kept = stage("kept", kept_books(mine, copies))

            current = current_copies(stored("copies", COPY, touched, PAGE))
            rejects = stored("rejects", REJECT, touched, PAGE).dropDuplicates(["fetch_id", "item_pos"]).join(
                current, [*PAGE, *RANK], "left_semi").drop(*RANK)
            root = f"{out}/catalog"
            old = L.read_stored(session, root)
            L.merge_books(
                session, root, old, kept, books,
                runs=old.runs.unionByName(landed.select("load_id")).distinct(),
                quarantine=old.quarantine.join(touched, PAGE, "left_anti").unionByName(rejects),
            )

    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_versions(spark: SparkSession, out: str) -> DataFrame:
    """Each stored book with its run, as the stream has processed pages so far."""
    return L.stored_versions(spark, f"{out}/catalog")
