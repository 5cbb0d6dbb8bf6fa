"""Prepare a corpus for training: from raw documents to packed windows of token ids.

Toxic documents go, passages that repeat lose all copies but one, near copies leave one document of each group, and
documents with text of benchmark items go. What is left is packed. Every stage writes its result, which the next one
reads, so that a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.benchmark_text import mark_benchmark_text
from folio.llm.jobs import held_out, tokenizer_path
from folio.llm.line_chunks import remove_repeated_chunks
from folio.llm.near_duplicates import link_near_duplicates
from folio.llm.packing import pack_documents
from folio.llm.toxicity import score_toxicity, train_toxicity
from folio.sources import storage


def drop_toxic(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that a model trained on `labels` takes for toxic go."""
    labels = spark.read.parquet(f"{path}/labels.parquet").where(~held_out())
    return score_toxicity(docs, train_toxicity(docs, labels)).where("score < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Passages of several lines, or of one long line, stay only where they come first."""
    return remove_repeated_chunks(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays; documents without an id all stay."""
    copies = link_near_duplicates(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that share ten words in a row with a benchmark item go."""
    benchmark = spark.read.parquet(f"{path}/benchmark.parquet")
    return mark_benchmark_text(docs, benchmark).where("n_hit = 0").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """The pieces of all documents, with their token ids, in windows of 2048."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents under `path`."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in STAGES:
        target = storage.scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, path).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
