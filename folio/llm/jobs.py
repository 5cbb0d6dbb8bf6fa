"""Jobs of (spark, folder of tables) that prepare a corpus for training."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.benchmark_text import mark_benchmark_text
from folio.llm.line_chunks import remove_repeated_chunks
from folio.llm.near_duplicates import link_near_duplicates
from folio.llm.packing import pack_documents
from folio.llm.page_text import extract_main_text, learn_weights
from folio.llm.quality import measure_quality
from folio.llm.repeated_strings import cut_repeated_strings
from folio.llm.secret_scan import KINDS, find_secrets
from folio.llm.shards import assign_shards
from folio.llm.token_files import read_token_files, with_checksums, write_token_files
from folio.llm.toxicity import score_toxicity, train_toxicity
from folio.sources import storage


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """One document in five, chosen by its id, is kept out of training to measure models."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def drop_repeated_strings(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document is left without strings of 50 bytes that an earlier document has."""
    cut = cut_repeated_strings(_table(spark, path, "documents"))
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    n_kept = F.octet_length("kept").cast("long")
    cut = cut.select("doc_id", (n_kept + n_removed).alias("n_bytes"), n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept")
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def group_near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return link_near_duplicates(_table(spark, path, "documents"))


def shard_documents(spark: SparkSession, path: str, n_shards: int = 24) -> DataFrame:
    """The shard and slot of every document, and where it would be with one shard more."""
    return assign_shards(_table(spark, path, "documents"), n_shards).withColumn("law", F.lit("key"))


def store_token_ids(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents as ORC files and describe each document from what they hold."""
    target = storage.scratch_path(spark, "token-files")
    write_token_files(_table(spark, path, "documents"), target, tokenizer or tokenizer_path("byte_bpe_50k.json"))
    return with_checksums(read_token_files(spark, target))


def pack_windows(spark: SparkSession, path: str, tokenizer: str | None = None, length: int = 2048) -> DataFrame:
    """The place of every piece of every document in training windows."""
    docs = _table(spark, path, "documents")
    return pack_documents(docs, tokenizer or tokenizer_path("word_bpe_49k.json"), length, with_ids=False)


def drop_repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """All documents without the passages, of several lines or one long line, that an earlier place has."""
    return remove_repeated_chunks(_table(spark, path, "documents"))


def judge_quality(spark: SparkSession, path: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return measure_quality(_table(spark, path, "documents"))


def find_contamination(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of how many."""
    found = mark_benchmark_text(_table(spark, path, "documents"), _table(spark, path, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def extract_pages(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, path, "pages")
    found = extract_main_text(pages.select("page_id", "url", "html"), learn_weights(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def rate_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """The toxicity of every document, from a model that has not seen the held-out labels."""
    docs = _table(spark, path, "documents")
    model = train_toxicity(docs, _table(spark, path, "labels").where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def scan_secrets(spark: SparkSession, path: str) -> DataFrame:
    """How many credentials every document holds, and where."""
    found = find_secrets(_table(spark, path, "documents"))
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(of_kind("assign", "access", "hex")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
