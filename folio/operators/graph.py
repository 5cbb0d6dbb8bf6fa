"""Connected components of the co-author graph.

Authors are joined when they share a book. Instead of materialising author
pairs (a book with many authors, or a very prolific author, would make that
quadratic), labels flow through the book-author bipartite graph: each round
a book takes the smallest label of its authors, each author the smallest
label of its books, and then every author jumps to its label's label. Labels
only decrease, so the loop stops when a round changes nothing; every label is
then the smallest author id of its component. Each round's labels are
checkpointed to the shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.sources import storage


def coauthor_components(book_authors: DataFrame) -> DataFrame:
    """``(author_id, component, component_size)`` for every author of the bridge table."""
    spark = book_authors.sparkSession
    storage.shared_dir(spark)
    edges = book_authors.select("book_id", "author_id").distinct().checkpoint()
    labels = edges.select("author_id").distinct().withColumn("label", F.col("author_id")).checkpoint()
    while True:
        book_label = edges.join(labels, "author_id").groupBy("book_id").agg(F.min("label").alias("bl"))
        via_books = edges.join(book_label, "book_id").groupBy("author_id").agg(F.min("bl").alias("nl"))
        stepped = labels.join(via_books, "author_id", "left").select(
            "author_id", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        hop = stepped.select(F.col("author_id").alias("label"), F.col("label").alias("hl"))
        jumped = stepped.join(hop, "label", "left").select(
            "author_id", F.least("label", F.coalesce("hl", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "author_id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "author_id", F.col("label").alias("component"), "component_size"
    )
