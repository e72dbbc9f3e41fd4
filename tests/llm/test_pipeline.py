"""The corpus pipeline from documents to ids, on rows made up for the test."""

from __future__ import annotations

import corpus_pipeline
from hrlake.llm.tables import stored

SCHEMA = "doc_id BIGINT, text STRING, source STRING, n_chars BIGINT, quality STRING, n_lines DATE, n_dropped STRING, finish_time INT"
LINE = "All rights to this text are reserved by its many owners."


def body(seed: int) -> str:
    return " ".join(f"word{(seed * 7919 + k * k * 31) % 99_991}" for k in range(90))


def test_stages_take_effect_and_keep_columns(spark, tmp_path):
    texts = [body(i) + "\n" + LINE for i in range(20)]
    texts += [texts[3], texts[3] + " more", None, "", "too short", "same words here " * 60]
    rows = [(i, text, "ab"[i % 2], None, f"q{i}", None, "d", i) for i, text in enumerate(texts)] + [(None, body(77), None, 5, "q", None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        source, docs = docs, stored(stage(spark, docs, str(tmp_path)), "test-pipeline")
        if name != "token ids":
            assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in source.schema]
            kept[name] = docs.collect()
            assert all(r.doc_id is None or (r.quality, r.n_dropped, r.finish_time) == (f"q{r.doc_id}", "d", r.doc_id) for r in kept[name])
    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    assert ids["quality rules"] == {*range(22), None}
    assert ids["line dedup"] == ids["quality rules"] and [r.doc_id for r in kept["line dedup"] if LINE in r.text] == [20, 21]
    assert all(r.n_chars == len(r.text) for r in kept["line dedup"])
    assert ids["near duplicates"] == {*range(20), None}
    assert ids["source mixing"] <= ids["near duplicates"] and len(ids["source mixing"]) > 15
    assert docs.count() == len(kept["source mixing"]) and docs.where("exact AND n_tokens = size(ids)").count() == docs.count()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
