"""The pipeline's stages over a small corpus made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghinorst", k=draw.randint(2, 7))) for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    clean = {i: "\n".join(sentence(10 * i + k, 40) for k in range(4)) for i in range(12)}
    near = clean[1].split()
    near[30] = "changed"
    token = "Zx9" + "qW3e" * 6  # a made-up credential
    texts = clean | {
        20: "too short", 21: "same words again " * 60, 22: None, 23: "",  # rejected
        24: clean[2].split("\n")[1] + "\n" + sentence(900, 60),  # one line of an earlier document
        25: " ".join(near),  # near copy of document 1, on one line
        26: sentence(901, 50) + f" token = '{token}' " + sentence(902, 20),
    }
    rows = [(i, t, "en", f"s{i}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    docs, found = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        if name != "best-fit packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            found[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
            assert clean.items() <= found[name].items()
    assert found["quality rules"].keys() == texts.keys() - {20, 21, 22, 23}
    assert found["line dedup"][24] == sentence(900, 60)
    assert found["line dedup"].keys() - found["near duplicates"].keys() == {25}
    assert token in found["near duplicates"][26] and token not in found["secret scan"][26]
    assert {r["doc_id"] for r in docs.select("doc_id").distinct().collect()} == found["secret scan"].keys()
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert np.isclose(whole.agg(F.sum("length")).first()[0], docs.agg(F.sum("length")).first()[0])


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
