"""Find passages of benchmark items in documents.

Winnowing comes first: of the hashes of four words in a row, each span of ten words keeps the smallest. Two texts that
share ten words share such a fingerprint, so documents without a fingerprint of any item are done. In the others,
each run of ten words is compared with those of the items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm import rows
from folio.sources import storage

WINDOW = 10
GRAM = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SIGNS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; only A to Z are lower-cased."""
    plain = F.translate(text, SIGNS + UPPER, " " * len(SIGNS) + LOWER)
    return F.array_remove(F.split(plain, " "), "")


def _shifted(array: str, n: int) -> Column:
    return F.slice(array, n + 1, F.size(array))


def _with_grams(d: DataFrame, sizes: set[int]) -> DataFrame:
    """Add g1, g2, ...: the hashes of so many words in a row, for all `sizes`. The last ones of each reach past the end.

    A longer run is hashed from two shorter ones. Every array is a column of its own and is computed once.
    """
    d = d.withColumn("g1", F.transform("words", lambda w: F.xxhash64(w)))
    needed, todo = set(), set(sizes)
    while todo:
        n = todo.pop()
        if n > 1 and n not in needed:
            needed.add(n)
            todo |= {n // 2, n - n // 2}
    for n in sorted(needed):
        d = d.withColumn(f"g{n}", F.zip_with(f"g{n // 2}", _shifted(f"g{n - n // 2}", n // 2), lambda a, b: F.xxhash64(a, b)))
    return d


def _runs(array: str, size: int) -> Column:
    """The elements of an array of hashes, or of their minima, that belong to whole runs of `size` words."""
    return F.slice(array, 1, F.greatest(F.size("words") - size + 1, F.lit(0)))


def _fingerprints(d: DataFrame) -> DataFrame:
    """Add `fingerprints`: the smallest hash of GRAM words in each run of WINDOW words."""
    d = _with_grams(d, {GRAM})
    least = lambda a, b: F.least(a, b)
    array, width = f"g{GRAM}", 1
    while width < WINDOW - GRAM + 1:
        step = min(width, WINDOW - GRAM + 1 - width)
        d = d.withColumn(f"m{width + step}", F.zip_with(array, _shifted(array, step), least))
        width += step
        array = f"m{width}"
    return d.withColumn("fingerprints", F.array_distinct(_runs(array, WINDOW)))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_hit, items) of the documents that share text with an item of `benchmark`.

    Items have `item_id` and `text`. An item of fewer than ten words is looked for as a whole; one without words is
    in no document. `n_hit` counts the words inside shared runs, `items` has the ids of the items as sorted strings.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(WINDOW))
    sizes = {x["size"] for x in items.select(size.alias("size")).distinct().collect()}  # ten at most
    short = sorted(sizes - {WINDOW})

    def runs(d: DataFrame, *keys: str) -> DataFrame:
        """Each run of words as long as some item needs it: its size, first word and two hashes."""
        d = _with_grams(d, {*sizes, *(n - 1 for n in sizes if n > 1)})
        each = []
        for n in sorted(sizes):
            # The second hash covers the same words but is made from another split.
            tail = F.zip_with("g1", _shifted(f"g{n - 1}", 1), lambda a, b: F.xxhash64(b, a)) if n > 1 else F.col("g1")
            d = d.withColumn(f"t{n}", tail)
            pairs = F.zip_with(_runs(f"g{n}", n), _runs(f"t{n}", n), lambda a, b: F.struct(a.alias("hash"), b.alias("check")))
            each.append(F.struct(F.lit(n).alias("size"), pairs.alias("pairs")))
        # Outer forms, because Spark guards plain ones with a filter that computes all arrays once more.
        d = d.select(*keys, F.size("words").alias("n"), F.inline_outer(F.array(*each)))
        d = d.select(*keys, "n", "size", F.posexplode_outer("pairs").alias("first", "pair")).where("first is not null")
        return d.select(*keys, "n", "size", "first", "pair.*")

    # Written once: both joins read it, and its size on disk tells Spark whether it can be broadcast.
    path = storage.scratch_path(spark, "benchmark-runs")
    if not sizes:
        none = rows.keyed(docs).where("false").select(*rows.KEY)
        return none.select("*", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    # Of a short item only the run that is the whole item counts.
    runs(items, "item_id").where(F.col("size") == F.least("n", F.lit(WINDOW))).select("item_id", "size", "hash", "check").distinct().write.parquet(f"{path}/runs")
    prints = _fingerprints(items).select(F.explode_outer("fingerprints").alias("mark"))
    item_runs = spark.read.parquet(f"{path}/runs")
    if short:
        prints = prints.union(item_runs.where(F.col("size") < WINDOW).select("hash"))
    prints.where("mark is not null").distinct().write.parquet(f"{path}/marks")

    d = rows.keyed(docs).withColumn("words", words(F.col("text")))
    marks = _with_grams(_fingerprints(d), set(short)).select(*rows.KEY, F.explode_outer(F.concat("fingerprints", *(_runs(f"g{n}", n) for n in short))).alias("mark"))
    suspects = marks.join(spark.read.parquet(f"{path}/marks"), "mark", "left_semi").select(*rows.KEY).distinct()
    s = suspects.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    suspected = rows.keyed(docs)
    suspected = suspected.join(s, suspected["doc_id"].eqNullSafe(s["id"]) & (suspected["text_hash"] == s["hash"]), "left_semi")
    run = ["size", "hash", "check"]
    hits = runs(suspected.withColumn("words", words(F.col("text"))), *rows.KEY)
    hits = hits.join(item_runs.select(*run).distinct(), run, "left_semi").select(*rows.KEY, "first", *run).distinct()
    path = storage.scratch_path(spark, "benchmark-hits")
    hits.write.parquet(path)
    hits = spark.read.parquet(path)
    covered = hits.select(*rows.KEY, F.explode(F.sequence("first", F.col("first") + F.col("size") - 1)).alias("word"))
    covered = covered.distinct().groupBy(*rows.KEY).agg(F.count(F.lit(1)).alias("n_hit"))
    named = hits.select(*rows.KEY, *run).distinct().join(item_runs, run)
    named = named.groupBy(*rows.KEY).agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    n = named.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "items")
    return covered.join(n, covered["doc_id"].eqNullSafe(n["id"]) & (covered["text_hash"] == n["hash"])).select(*rows.KEY, "n_hit", "items")


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add n_words, n_hit and items to `docs`: its words, those inside text shared with items, and these items' ids.

    A null text has no words. All rows and columns stay; rows with equal id and text get the same figures. Columns of
    the same names are replaced. Without items nothing is hit.
    """
    found = rows.with_found(docs, find_benchmark_text(docs, benchmark))
    n_words = F.coalesce(F.size(words(F.col("row.text"))), F.lit(0)).cast("long")
    n_words = F.when(F.col("row.text").isNull(), F.lit(0).cast("long")).otherwise(n_words)
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(*rows.unpacked(docs, n_words=n_words, n_hit=n_hit, items=items))
