"""Jobs over the whole corpus: scanning, ingestion, lengths, lines and counts.

Each job takes the Spark session and the folder holding the input tables and
returns a DataFrame.  Jobs that the workflow needs as stored tables write them
to a fresh folder under the shared root and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.operators.counts import class_doc_stats, class_term_counts
from doclabel.operators.documents import document_lengths as _document_lengths
from doclabel.operators.documents import line_scan as _line_scan
from doclabel.operators.documents import word_count as _word_count
from doclabel.operators.resplit import resplit
from doclabel.plans.common import Run, corpus, training_corpus
from doclabel.sources.corpus import corpus_from_reads
from doclabel.sources.corpus_table import STAGE_PARTITIONS, read_corpus, write_corpus, write_table
from doclabel.sources.files import read_document_folder
from doclabel.sources.tables import wire_docs


def corpus_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current labelled corpus: newest version of every train/test file."""
    return corpus(spark, tables_dir)


def ingest_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current corpus as a table partitioned by split and label.

    Hidden files and folders other than train and test are left out; the
    newest version of each path is kept and repeated reads count once.  The read
    log is always the source, also when the session names an ingested table.
    """
    run = Run(spark, "ingest_corpus", out_dir)
    path = run.path("corpus")
    write_corpus(corpus_from_reads(wire_docs(spark, tables_dir)), path)
    return read_corpus(spark, path)


def ingest_text_folder(spark: SparkSession, tables_dir: str | None, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the labelled text files in ``folder`` into a corpus table partitioned by split and label.

    ``folder`` holds ``input/<split>/<label>/<file>``; no input tables are read.  Name the
    written table in the session setting ``doclabel.corpus.table`` to train and score on it.
    """
    run = Run(spark, "ingest_text_folder", out_dir)
    write_corpus(read_document_folder(spark, folder), run.path("corpus"))
    return read_corpus(spark, run.path("corpus")).drop("modified_at")


def resplit_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Divide the corpus anew into training and test documents so that no text is in both.

    The result is written as a corpus table; name its folder in the session setting
    ``doclabel.corpus.table`` to train and score on it.
    """
    run = Run(spark, "resplit_corpus", out_dir)
    write_corpus(corpus(spark, tables_dir), run.path("source"), partition_by=STAGE_PARTITIONS)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_corpus(resplit(read_corpus(spark, run.path("source")), run.path("groups"), partitions), run.path("corpus"))
    return read_corpus(spark, run.path("corpus"))


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens, distinct terms and lines of every corpus document."""
    return _document_lengths(corpus(spark, tables_dir))


def line_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every corpus document, numbered from 1."""
    return _line_scan(corpus(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every term over the whole corpus (both splits, all classes)."""
    return _word_count(corpus(spark, tables_dir))


def class_term_counts_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training term counts of every class at once."""
    return class_term_counts(training_corpus(spark, tables_dir))


def class_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training documents per class, and how many of them have no tokens."""
    stats = class_doc_stats(training_corpus(spark, tables_dir))
    return stats.select("label", F.col("n_docs").cast("long"), F.col("n_empty").cast("long"))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct terms over all training documents (profiling, not scoring)."""
    from doclabel.operators.profiling import approx_vocabulary_size as estimate

    return estimate(training_corpus(spark, tables_dir))


def approx_distinct_terms_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct training terms of every class."""
    from doclabel.operators.profiling import approx_distinct_terms_per_class as estimate

    return estimate(training_corpus(spark, tables_dir))


def approx_document_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of training document length per class."""
    from doclabel.operators.profiling import approx_length_quantiles

    return approx_length_quantiles(training_corpus(spark, tables_dir))


def approx_frequent_terms(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Terms holding at least about 0.1% of their class's training tokens, with counts."""
    from doclabel.operators.profiling import frequent_terms

    run = Run(spark, "approx_frequent_terms", out_dir)
    counts = write_table(class_term_counts(training_corpus(spark, tables_dir)),
                         run.path("class_terms"))
    totals = {r["label"]: r["n"] for r in counts.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    return frequent_terms(counts, totals)
