"""Near-duplicate book descriptions by MinHash with locality-sensitive banding.

A description's shingles are its runs of three consecutive words. Books with
identical shingle sets are collapsed first, so a description copied onto
many books is compared once. Each distinct set gets a MinHash signature of
``bands * rows`` values; two sets become candidates when all values of one
band agree. Candidates are then verified with their exact Jaccard
similarity, so every reported pair is a true pair and its similarity exact.
With the defaults (20 bands of 5) a pair at similarity 0.8 is found with
probability above 0.999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.exprs import words
from folio.sources import storage


def shingles(w: Column, k: int = 3) -> Column:
    """Distinct runs of ``k`` consecutive words of an array of words.

    The runs come from zipping the array with its shifted copies, so no
    lambda refers back to the whole array.
    """
    shifted = [F.slice(w, j + 1, F.greatest(F.size(w), F.lit(1))) for j in range(k)]
    zipped = F.arrays_zip(*shifted)
    fields = [str(j) for j in range(k)]
    runs = F.transform(
        F.filter(zipped, lambda z: z[fields[-1]].isNotNull()),
        lambda z: F.concat_ws(" ", *[z[f] for f in fields]),
    )
    return F.coalesce(F.array_distinct(runs), F.array().cast("array<string>"))


def similar_descriptions(
    books: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5, seed: int = 7
) -> DataFrame:
    """Pairs of books (book_a < book_b) whose description shingle sets have Jaccard >= ``threshold``."""
    spark = books.sparkSession
    storage.shared_dir(spark)
    with_words = books.select("book_id", words(F.col("book_description")).alias("_w"))
    sets = with_words.select("book_id", F.array_sort(shingles(F.col("_w"))).alias("sh")).where(F.size("sh") > 0)
    # One row per distinct shingle set, named by its smallest book id.
    distinct = sets.groupBy("sh").agg(F.min("book_id").alias("set_id")).checkpoint()
    members = sets.join(distinct, "sh").select("set_id", "book_id").checkpoint()
    # MinHash: one hash per shingle, then bands * rows re-seeded minima in a single aggregate.
    hashed = distinct.select("set_id", F.explode("sh").alias("s")).select("set_id", F.xxhash64("s").alias("h"))
    mins = [F.min(F.xxhash64(F.col("h"), F.lit(seed + i))) for i in range(bands * rows)]
    sig = hashed.groupBy("set_id").agg(F.array(*mins).alias("sig"))
    bucket = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows))
    )
    banded = sig.select("set_id", F.posexplode(bucket).alias("band", "bucket"))
    a = banded.withColumnRenamed("set_id", "ka")
    b = banded.withColumnRenamed("set_id", "kb")
    cand = a.join(b, ["band", "bucket"]).where(F.col("ka") < F.col("kb")).select("ka", "kb").distinct()
    sa = distinct.select(F.col("set_id").alias("ka"), F.col("sh").alias("sa"))
    sb = distinct.select(F.col("set_id").alias("kb"), F.col("sh").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size(F.array_union("sa", "sb"))
    set_pairs = (
        cand.join(sa, "ka").join(sb, "kb")
        .select("ka", "kb", (inter / union).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    ma = members.select(F.col("set_id").alias("ka"), F.col("book_id").alias("x"))
    mb = members.select(F.col("set_id").alias("kb"), F.col("book_id").alias("y"))
    across = set_pairs.join(ma, "ka").join(mb, "kb").select("x", "y", "similarity")
    # Books that share one shingle set are identical copies: similarity 1.
    within = ma.join(mb, F.col("ka") == F.col("kb")).where(F.col("x") < F.col("y")).select(
        "x", "y", F.lit(1.0).alias("similarity")
    )
    return across.unionByName(within).select(
        F.least("x", "y").alias("book_a"), F.greatest("x", "y").alias("book_b"), F.col("similarity").cast("double")
    )
