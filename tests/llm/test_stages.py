"""Shared steps of the operators, on rows made up for the tests."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from doclabel.llm import stages


def test_functions_get_all_rows_in_small_batches(spark):
    long_row = 3 * stages.PART_BYTES
    size = F.when(F.col("id") == 700, long_row).otherwise(20_000)
    docs = spark.range(0, 1000, 1, 1).select("id", F.repeat(F.lit("x"), size).alias("text"))

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = pa.array([len(t) for t in batch["text"].to_pylist()], pa.int64())
        whole = pa.array([batch.nbytes] * batch.num_rows, pa.int64())
        return pa.RecordBatch.from_arrays([batch["id"], sizes, whole], names=["id", "size", "batch"])

    rows = stages.map_batches(docs, measure, "id long, size long, batch long").collect()
    assert [(r["id"], r["size"]) for r in rows] == [(k, long_row if k == 700 else 20_000) for k in range(1000)]
    assert max(r["batch"] for r in rows if r["id"] != 700) <= stages.PART_BYTES
