"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and each result is
written as a table before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.llm.decontamination import benchmark_leaks
from doclabel.llm.near_duplicates import near_duplicate_groups
from doclabel.llm.packing import pack
from doclabel.llm.quality import accepted
from doclabel.llm.repeated_lines import remove_repeated_lines
from doclabel.llm.stages import staged, without
from doclabel.llm.token_counts import vocabulary_path
from doclabel.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return accepted(docs, read_table(spark, tables_dir, "labels"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; documents of which nothing is left go."""
    cut = remove_repeated_lines(docs).where("removed_lines = 0 or text rlike '[^ \\t-\\r]'")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, length).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = staged(near_duplicate_groups(docs), "groups")
    return without(docs, "doc_id", groups.where("not kept").select(F.col("doc_id").alias("removed_id")).distinct())


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = staged(benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark")), "leaks")
    return without(docs, "doc_id", leaks.select(F.col("doc_id").alias("leaking_id")).distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack(docs, vocabulary_path())


STAGES = [
    ("quality", keep_good_documents),
    ("repeated passages", cut_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
