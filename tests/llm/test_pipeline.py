"""The whole corpus pipeline on a small corpus made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _prose(r: random.Random, n: int) -> str:
    words = ["".join(r.choice("abcdeilmnorstu") for _ in range(r.randint(2, 8))) for _ in range(n)]
    return " ".join(" ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n, 9))


def test_every_stage_takes_effect(spark, tmp_path):
    r = random.Random(8)
    good = {i: _prose(r, 120) for i in range(1, 161)}
    junk = {i: " ".join(r.choice(["$$$", "!!!", "CLICK", "http://x", "0000"]) for _ in range(90)) for i in range(201, 361)}
    # A near copy with an edit in every 40 words: too short runs to cut, but above 0.75 of the shingles.
    near = " ".join("edited" if k % 40 == 20 else w for k, w in enumerate(good[5].split()))
    item, shared = _prose(r, 40), _prose(r, 70)
    odd = {
        401: good[5], 402: near,
        403: _prose(r, 80) + " " + item,  # holds a benchmark item
        404: _prose(r, 90) + " " + shared, 405: _prose(r, 90) + " " + shared,  # share a passage
        406: None, 407: "",
    }
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in (good | junk | odd).items()]
    tables = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tables}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in (*good, *junk)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.staged(stage(spark, docs, tables), "test-stage")
        assert after.columns == docs.columns
        kept[name], docs = {x["doc_id"]: x["text"] for x in after.collect()}, after
    assert set(good) <= set(kept["quality"]) and not set(junk) & set(kept["quality"])
    assert kept["repeated passages"][404].endswith(shared) and shared[20:] not in kept["repeated passages"][405]
    assert {5, 404, 405} <= set(kept["near duplicates"]) and not {401, 402} & set(kept["near duplicates"])
    assert 403 in kept["near duplicates"] and 403 not in kept["benchmark"]

    packed = corpus_pipeline.run(spark, tables)
    assert {x["doc_id"] for x in packed.collect()} == set(kept["benchmark"])
    rooms = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert rooms.where("used != end or used > 4096").count() == 0
