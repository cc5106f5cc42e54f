"""Shared pieces of the end-to-end jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.sources.corpus import CORPUS_SPLITS, corpus_from_reads, visible_reads
from doclabel.sources.corpus_table import STAGE_PARTITIONS, read_corpus, write_corpus
from doclabel.sources.tables import resolve_pair, wire_docs
from doclabel.workspace import new_run_dir


class Run:
    """The output folder of one job run; every stage writes a table in it."""

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.dir = (out_dir or new_run_dir(spark, job)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def new_path(self, name: str) -> str:
        """A folder not used before, for results written again when a run continues in its folder."""
        return f"{self.dir}/{name}-{uuid.uuid4().hex[:12]}"


# Session setting naming an ingested corpus table (see ``ingest_corpus``).  When
# set, jobs read the corpus from it, and a class filter prunes its split/label
# partitions, instead of choosing versions from the whole read log again.
CORPUS_TABLE_SETTING = "doclabel.corpus.table"


def ingested_corpus(spark: SparkSession) -> DataFrame | None:
    """The corpus table named by the session setting, or None."""
    path = spark.conf.get(CORPUS_TABLE_SETTING, None)
    return read_corpus(spark, path) if path else None


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current corpus: the ingested table if the session names one, else built from the read log."""
    table = ingested_corpus(spark)
    return table if table is not None else corpus_from_reads(wire_docs(spark, tables_dir))


def class_corpus(spark: SparkSession, tables_dir: str, labels: list[str]) -> DataFrame:
    """The corpus restricted to ``labels``.

    From an ingested table the filter prunes label partitions.  From the read
    log: split and label are path components, so every version of a path
    carries the same ones and the filter runs before choosing versions, in
    the Parquet scan.
    """
    table = ingested_corpus(spark)
    if table is not None:
        return table.where(F.col("label").isin(*labels))
    reads = wire_docs(spark, tables_dir).where(F.col("label").isin(*labels))
    return corpus_from_reads(reads)


def training_corpus(spark: SparkSession, tables_dir: str, labels: list[str] | None = None) -> DataFrame:
    """Training documents, optionally of ``labels`` only.

    Split and label are path components, so both filters run in the scan and
    texts of other documents are never read or shuffled.
    """
    table = ingested_corpus(spark)
    source = table if table is not None else wire_docs(spark, tables_dir)
    source = source.where(F.col("split") == "train")
    if labels is not None:
        source = source.where(F.col("label").isin(*labels))
    return source if table is not None else corpus_from_reads(source)


def document_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_path, split and label of every corpus document, without reading any text."""
    table = ingested_corpus(spark)
    if table is not None:
        return table.select("doc_path", "split", "label")
    return visible_reads(wire_docs(spark, tables_dir)).select("doc_path", "split", "label").distinct()


def ingest_pair(run: Run, tables_dir: str, positive: str, negative: str) -> DataFrame:
    """Write the train and test documents of the two classes and read them back."""
    path = run.path("corpus")
    write_corpus(class_corpus(run.spark, tables_dir, [positive, negative]), path, partition_by=STAGE_PARTITIONS)
    return read_corpus(run.spark, path)


def pair(spark: SparkSession, tables_dir: str, positive: str | None, negative: str | None):
    return resolve_pair(spark, tables_dir, positive, negative)


__all__ = [
    "CORPUS_SPLITS", "Run", "class_corpus", "corpus", "document_labels", "ingest_pair", "pair", "training_corpus",
]
