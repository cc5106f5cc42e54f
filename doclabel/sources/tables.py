"""Readers for the input tables, each a Parquet file or folder named after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of each input table, in storage order.
WIRE_DOCS = ["read_id", "doc_path", "split", "label", "body", "n_bytes", "modified_at", "ingested_at"]
FILE_LISTING = ["doc_path", "n_bytes", "listed_at"]
STORED_LINES = ["file_path", "line_no", "line"]
CLASS_PAIRS = ["task_id", "positive", "negative", "note", "created_at"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def wire_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of corpus file reads."""
    return read_table(spark, tables_dir, "wire_docs").select(*WIRE_DOCS)


def file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One directory listing of the corpus tree."""
    return read_table(spark, tables_dir, "file_listing").select(*FILE_LISTING)


def model_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of stored model files (class counts and class totals)."""
    return read_table(spark, tables_dir, "model_lines").select(*STORED_LINES)


def vector_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of stored per-document term-count files."""
    return read_table(spark, tables_dir, "vector_lines").select(*STORED_LINES)


def class_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary classification tasks."""
    return read_table(spark, tables_dir, "class_pairs").select(*CLASS_PAIRS)


def default_pair(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """(positive, negative) of the task with the smallest task_id."""
    row = (
        class_pairs(spark, tables_dir)
        .orderBy(F.col("task_id").asc())
        .select("positive", "negative")
        .first()
    )
    if row is None:
        raise ValueError("class_pairs is empty; pass positive and negative explicitly")
    return row["positive"], row["negative"]


def resolve_pair(
    spark: SparkSession, tables_dir: str, positive: str | None, negative: str | None
) -> tuple[str, str]:
    """The given pair, or the default task's pair when neither is given."""
    if (positive is None) != (negative is None):
        raise ValueError("give both positive and negative, or neither")
    if positive is not None and negative is not None:
        return positive, negative
    return default_pair(spark, tables_dir)
