"""Token counts of whole documents under a BPE vocabulary, without building the tokens' text."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.llm.merging import encoder
from doclabel.llm.stages import map_batches
from doclabel.sources.tables import read_table

CONTEXT_TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens, over_limit.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text has no bytes and no tokens; a null ``doc_id`` stays null; repeated
    rows are counted each.  No rows are shuffled.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = pa.array(encoder(vocabulary).counts(batch["text"].to_pylist()), pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["n_bytes"], tokens], names=["doc_id", "n_bytes", "n_tokens"]
        )

    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    rows = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        text.cast("binary").alias("text"),
    )
    counted = map_batches(rows, count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document of ``documents``."""
    return count_tokens(read_table(spark, tables_dir, "documents"), vocabulary_path())
