"""The whole pipeline on a small corpus with one case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark, prose, tmp_out):
    rng = random.Random(3)
    plain = [(i, prose(90)) for i in range(60)]
    # Made up for the test: one insult marks the toxic documents.
    toxic = [(100 + i, f"{prose(20)} {rng.choice(['numskull', 'blockhead'])} {prose(20)}") for i in range(30)]
    item = prose(40).replace("\n", " ")
    copied = plain[5][1].replace("\n", " ")
    leak, near = (200, f"{prose(20)} {item} {prose(20)}"), (201, copied.replace(copied.split(" ")[40], "other", 1))
    rows = [(i, t, "en", "s", len(t)) for i, t in [*plain, *toxic, leak, near]] + [(202, None, None, None, None), (203, "", "en", "s", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_out}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i, _ in plain + toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_out}/documents.parquet"), []
    for k, (_, stage) in enumerate(pipeline.STAGES):
        stage(spark, docs, tmp_out).write.parquet(f"{tmp_out}/{k}")
        last, docs = docs, spark.read.parquet(f"{tmp_out}/{k}")
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        assert k == 4 or docs.columns == last.columns
    everything = {r[0] for r in rows}
    assert everything - kept[0] == {i for i, _ in toxic}
    assert kept[1] == kept[0]
    assert kept[1] - kept[2] == {201}
    assert kept[2] - kept[3] == {200}
    assert kept[4] == kept[3]
