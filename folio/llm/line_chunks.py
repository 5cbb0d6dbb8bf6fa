"""Remove passages that other documents, or earlier places, have word for word.

A passage is two neighbouring lines or more, or a single line of over 50 words. Documents are cut into chunks of about
four lines where a rolling hash of the lines says so, so equal passages are cut alike wherever they stand. Chunks with
equal hashes are compared byte by byte, and those that repeat go. A shared run of lines seldom begins and ends with a
chunk, so the rest of it is found by looking up pairs of neighbouring lines that no such chunk holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm import rows
from folio.sources import storage

LONG_LINE = r"\A\s*+(?:\S++\s++){50}\S"  # over 50 words
PLACE = ("doc_id", "text_hash", "start")
FILTER_WORDS = 1 << 18  # of 64 bits each


def _rolled(a: Column, b: Column) -> Column:
    """The rolling hash (cyclic polynomial) of two neighbouring lines, from their hashes."""
    return F.shiftleft(a, 1).bitwiseXOR(F.shiftrightunsigned(a, 63)).bitwiseXOR(b)


def cut_into_chunks(docs: DataFrame, mean_lines: int = 4) -> DataFrame:
    """(doc_id, text_hash, start, end, n_lines, lines): the chunks of every document of (doc_id, text_hash, text).

    A chunk ends between two lines whose rolling hash is a multiple of `mean_lines`, so a changed line moves only the
    boundaries beside it. `start` and `end` count lines from 0. Blank lines are passed over. `lines` also has the line
    after the chunk's `n_lines` own ones, if there is one.
    """
    d = docs.where("text is not null").withColumn("lines", F.split("text", "\n"))
    line = lambda x, i: F.struct(i.alias("at"), x.alias("line"), F.xxhash64(x).alias("hash"))
    d = d.withColumn("lines", F.filter(F.transform("lines", line), lambda x: F.trim(x["line"], F.lit(" \t\r")) != ""))
    n_pairs = F.greatest(F.size("lines") - 1, F.lit(0))
    rolled = F.zip_with(F.slice("lines", 1, n_pairs), F.slice("lines", 2, n_pairs), lambda a, b: _rolled(a["hash"], b["hash"]))
    cuts = F.transform(rolled, lambda r, i: F.when(F.pmod(r, F.lit(mean_lines)) == 0, i + 1))
    d = d.select("doc_id", "text_hash", "lines", F.array_compact(cuts).alias("cuts"))

    def chunk(start: Column, end: Column) -> Column:
        return F.struct((end - start).alias("n_lines"), F.slice("lines", start + 1, end - start + 1).alias("lines"))

    chunks = F.zip_with(F.concat(F.array(F.lit(0)), "cuts"), F.concat("cuts", F.array(F.size("lines"))), chunk)
    # The outer form, because Spark guards the plain one with a filter that computes all of the above once more.
    d = d.select("doc_id", "text_hash", F.inline_outer(chunks)).where("n_lines > 0")
    end = F.element_at("lines", F.col("n_lines"))["at"] + 1
    return d.select("doc_id", "text_hash", F.col("lines")[0]["at"].alias("start"), end.alias("end"), "n_lines", "lines")


def _chunk_text() -> Column:
    return F.array_join(F.slice("lines", 1, F.col("n_lines"))["line"], "\n")


def _short_passages() -> Column:
    """(start, end, inner, digest) of each pair of neighbouring lines and each long line of a chunk.

    The pair that reaches into the next chunk is not an inner one.
    """
    n_pairs = F.size("lines") - 1

    def pair(a: Column, b: Column) -> Column:
        digest = F.unhex(F.sha2(F.concat(a["line"], F.lit("\n"), b["line"]), 256))
        return F.struct(a["at"].alias("start"), (b["at"] + 1).alias("end"), (b["at"] < F.col("end")).alias("inner"), digest.alias("digest"))

    def alone(x: Column) -> Column:
        digest = F.unhex(F.sha2(x["line"], 256))
        return F.struct(x["at"].alias("start"), (x["at"] + 1).alias("end"), F.lit(True).alias("inner"), digest.alias("digest"))

    long_lines = F.filter(F.slice("lines", 1, F.col("n_lines")), lambda x: x["line"].rlike(LONG_LINE))
    return F.concat(F.zip_with(F.slice("lines", 1, n_pairs), F.slice("lines", 2, n_pairs), pair), F.transform(long_lines, alone))


def _written(df: DataFrame, name: str) -> DataFrame:
    path = storage.scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _maybe_in(df: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows of `df` whose `hash` may be in `hashes`, by a bit map that never has more than FILTER_WORDS rows."""
    word = F.pmod(F.shiftright("hash", 6), F.lit(FILTER_WORDS)).alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("hash", F.lit(64)).cast("int"))
    bits = hashes.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    near = df.withColumn("word", word).join(F.broadcast(bits), "word")
    return near.where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits")


def find_repeated_chunks(chunks: DataFrame, summary: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, end) of each chunk of two lines or more that an earlier place has byte for byte.

    `summary` has the place and `hash` of each chunk. Hardly any chunks but those whose hash repeats are shuffled
    with their text. One whose
    text differs from the first of its hash is left to the search for pairs.
    """
    place = F.struct(*PLACE)
    often = summary.where("n_lines > 1").groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    often = _written(often.where("first != last").select("hash", "first"), "repeated-hashes")
    texts = chunks.where("n_lines > 1").select(*PLACE, "end", _chunk_text().alias("chunk"))
    texts = _maybe_in(texts.withColumn("hash", F.xxhash64("chunk")), often).join(often, "hash")
    texts = _written(texts.withColumn("is_first", place == F.col("first")).drop("first"), "repeated-chunks")
    firsts = texts.where("is_first").groupBy("hash").agg(F.first("chunk").alias("first_chunk"))
    copies = texts.where("not is_first").join(firsts, "hash").where("chunk = first_chunk")
    return copies.select(*PLACE, "end").distinct()


def find_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, removed): the lines, as sorted runs (start, end), that a document has to give up.

    Of equal passages the first stays: the one with the smallest doc_id, and there the one nearest to the start. What
    lies inside a repeated chunk is never the first of its kind, so it needs no search of its own. Pairs are equal if
    their SHA-256 digests are.
    """
    chunks = cut_into_chunks(rows.keyed(docs))
    summary = chunks.select(*PLACE, "n_lines", F.xxhash64(_chunk_text()).alias("hash"), _short_passages().alias("short"))
    summary = _written(summary, "line-chunks")
    gone = _written(find_repeated_chunks(chunks, summary.drop("short")), "removed-chunks")

    g = gone.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("h"), F.col("start").alias("s"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("h")) & (F.col("start") == F.col("s"))
    left = summary.join(g, same, "left")
    left = left.select("doc_id", "text_hash", F.col("s").isNotNull().alias("is_gone"), F.inline_outer("short"))
    short = _written(left.where("digest is not null and not (is_gone and inner)").drop("is_gone", "inner"), "short-passages")
    place = F.struct(*PLACE)
    firsts = short.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    copies = short.join(firsts.drop("last"), "digest").where(place != F.col("first")).select(*PLACE, "end")
    return copies.union(gone).groupBy(*rows.KEY).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed"))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """`docs` without repeated passages in `text`, and with `n_removed_lines`.

    A single line of up to 50 words that repeats stays. For every line that goes, an equal one stays at an earlier
    place. All rows stay, also those left with an empty text, and a null text stays null. Rows with equal id and text
    count as one document, so repeated rows do not take text from each other. Columns `n_chars`, if there, and `text`
    are the only ones that change.
    """
    found = rows.with_found(docs, find_repeated_passages(docs))
    found = found.withColumn("lines", F.split("row.text", "\n"))
    # Runs may overlap, but a later one never ends before an earlier one. What lies between two neighbours is kept.
    ends = F.concat(F.transform("removed", lambda r: r["start"]), F.array(F.size("lines")))
    starts = F.concat(F.array(F.lit(0)), F.transform("removed", lambda r: r["end"]))
    kept = F.flatten(F.zip_with(starts, ends, lambda s, e: F.slice("lines", s + 1, F.greatest(e - s, F.lit(0)))))
    found = found.withColumn("kept_lines", kept)
    found = found.withColumn("kept", F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join("kept_lines", "\n")))
    n_removed = F.when(F.col("removed").isNull(), 0).otherwise(F.size("lines") - F.size("kept_lines"))
    changed = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("removed").isNull(), F.col("row.n_chars")).otherwise(F.length("kept"))
    return found.select(*rows.unpacked(docs, **changed, n_removed_lines=n_removed))
