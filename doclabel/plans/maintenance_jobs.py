"""Jobs that keep tables current, export models, and check corpus quality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.functions.text import token_count, tokens
from doclabel.operators import quality
from doclabel.operators.quality import DAY_MICROS
from doclabel.operators.counts import class_term_counts
from doclabel.operators.documents import doc_terms
from doclabel.operators.model import fit, load_model, score
from doclabel.plans.common import Run, corpus, ingest_pair, pair, training_corpus
from doclabel.sources.corpus import (
    VERSION_COLUMNS,
    batch_versions,
    corpus_from_reads,
    test_documents,
    training_documents,
    visible_reads,
)
from doclabel.sources.corpus_table import write_table
from doclabel.sources.export import legacy_layout_lines, write_counts_tsv, write_legacy_layout
from doclabel.sources.tables import file_listing, wire_docs


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def export_counts_tsv(spark: SparkSession, tables_dir: str, positive: str | None = None,
                      negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the pair's class term counts as sorted term<TAB>count text, one folder per class."""
    p, n = pair(spark, tables_dir, positive, negative)
    run = Run(spark, "export_counts_tsv", out_dir)
    docs = ingest_pair(run, tables_dir, p, n)
    model = fit(training_documents(docs, [p, n]), p, n, run.path("model"))
    lines = write_counts_tsv(model.class_terms, run.path("counts"), run.path("ranking"), _partitions(spark))
    return write_table(lines, run.path("lines"))


def export_legacy_layout(spark: SparkSession, tables_dir: str, positive: str | None = None,
                            negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the trained model and test vectors as the legacy output tree."""
    p, n = pair(spark, tables_dir, positive, negative)
    run = Run(spark, "export_legacy_layout", out_dir)
    docs = ingest_pair(run, tables_dir, p, n)
    model = fit(training_documents(docs, [p, n]), p, n, run.path("model"))
    test_terms = doc_terms(test_documents(docs, [p, n]), ("label", "file_name"))
    lines = legacy_layout_lines(
        model.term_table(), p, n, {p: model.pos.n_lines, n: model.neg.n_lines},
        model.vocab_size, test_terms, spark,
    )
    return write_legacy_layout(lines, run.path("tree"), run.path("ranking"), _partitions(spark))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of byte-identical corpus texts and how they spread over classes and splits."""
    return quality.duplicate_groups(corpus(spark, tables_dir))


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test documents whose exact text also occurs among training documents."""
    return quality.split_leakage(corpus(spark, tables_dir))


def corpus_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated reads, versions, late reads, unreadable and empty files per folder."""
    return quality.read_log_quality(wire_docs(spark, tables_dir))


def listing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files never read, reads of unlisted files, and size mismatches."""
    return quality.listing_differences(file_listing(spark, tables_dir), wire_docs(spark, tables_dir))


def apply_reads(reads: DataFrame, folder: str) -> DataFrame:
    """The corpus after ``reads`` are merged into the versions stored in ``folder``.

    The versions are a Parquet table partitioned by ingestion day (UTC).  The newest
    version of a path counts, so batches may come in any order, and applying one again
    changes nothing.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(DAY_MICROS)).cast("int"))
    versions = visible_reads(reads).select(*VERSION_COLUMNS, day.alias("ingested_on"))
    versions.write.mode("append").partitionBy("ingested_on").parquet(folder)
    return corpus_from_reads(reads.sparkSession.read.schema(versions.schema).parquet(folder))


def upsert_corpus_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           since: date | None = None) -> DataFrame:
    """Merge the read log into the corpus table kept in ``out_dir`` and return the table.

    ``since`` restricts the batch to reads ingested from that day (UTC) on; the filter
    reaches the Parquet scan.
    """
    run = Run(spark, "upsert_corpus_versions", out_dir)
    reads = wire_docs(spark, tables_dir)
    if since is not None:
        start = (since - date(1970, 1, 1)).days * DAY_MICROS
        reads = reads.where(F.col("ingested_at") >= F.timestamp_micros(F.lit(start)))
    return write_table(apply_reads(reads, run.path("versions")), run.new_path("corpus"))


def _signed_terms(docs: DataFrame, sign: int) -> DataFrame:
    return docs.select("label", F.explode(tokens("text")).alias("term"), F.lit(sign).alias("d"))


def _changed_versions(base_versions: DataFrame, incoming: DataFrame):
    """(removed, added) training documents when ``incoming`` versions replace ``base_versions``.

    Only versions newer than the stored one count; repeated or older reads
    change nothing.
    """
    key = F.struct("modified_at", "ingested_at", "read_id")
    old = base_versions.select(
        "doc_path", key.alias("_old_v"), F.col("split").alias("_old_split"),
        F.col("label").alias("_old_label"), F.col("body").alias("_old_body"),
    )
    changed = incoming.withColumn("_v", key).join(old, "doc_path", "left").where(
        F.col("_old_v").isNull() | (F.col("_v") > F.col("_old_v"))
    )
    removed = changed.where(F.col("_old_v").isNotNull() & (F.col("_old_split") == "train")).select(
        F.col("_old_label").alias("label"), F.coalesce("_old_body", F.lit("")).alias("text")
    )
    added = changed.where(F.col("split") == "train").select(
        "label", F.coalesce("body", F.lit("")).alias("text")
    )
    return removed, added


def merge_counts(base_counts: DataFrame, base_versions: DataFrame, incoming: DataFrame) -> DataFrame:
    """Apply newer versions in ``incoming`` to ``base_counts`` (label, term, n).

    A new training document adds its counts; a newer version of a known path
    first retracts the counts of the version it replaces.  Repeated or older
    reads change nothing.  Rows whose count reaches 0 disappear.
    """
    removed, added = _changed_versions(base_versions, incoming)
    deltas = _signed_terms(removed, -1).unionByName(_signed_terms(added, 1))
    merged = base_counts.select("label", "term", F.col("n").alias("d")).unionByName(deltas)
    return merged.groupBy("label", "term").agg(F.sum("d").cast("long").alias("n")).where(F.col("n") != 0)


def merge_doc_totals(base_totals: DataFrame, base_versions: DataFrame, incoming: DataFrame) -> DataFrame:
    """Apply newer versions to per-class training totals (label, n_docs, n_tokens)."""
    removed, added = _changed_versions(base_versions, incoming)

    def signed(docs: DataFrame, sign: int) -> DataFrame:
        return docs.select("label", F.lit(sign).cast("long").alias("n_docs"),
                           (F.lit(sign) * token_count("text")).cast("long").alias("n_tokens"))

    rows = base_totals.select("label", "n_docs", "n_tokens").unionByName(signed(removed, -1)).unionByName(
        signed(added, 1))
    return rows.groupBy("label").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where(
        F.col("n_docs") != 0)


def merge_model_counts(spark: SparkSession, tables_dir: str, cutoff=None, out_dir: str | None = None) -> DataFrame:
    """Build training counts from reads up to ``cutoff``, then merge the later reads in.

    ``cutoff`` defaults to the (approximate) median ingestion time; the final
    counts do not depend on it.  Per-class document counts and token totals
    are merged the same way and written as ``class_totals`` beside the counts.
    """
    run = Run(spark, "merge_model_counts", out_dir)
    reads = wire_docs(spark, tables_dir)
    if cutoff is None:
        micros = reads.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5, 10000).alias("m")).first()["m"]
        cutoff = F.timestamp_micros(F.lit(micros))
    else:
        cutoff = F.lit(cutoff).cast("timestamp")
    early = reads.where(F.col("ingested_at") <= cutoff)
    later = reads.where(F.col("ingested_at") > cutoff)
    base_versions = write_table(batch_versions(early), run.path("base_versions"))
    base_docs = base_versions.select(
        "label", "split", F.coalesce("body", F.lit("")).alias("text")
    )
    base_train = training_documents(base_docs)
    base_counts = write_table(class_term_counts(base_train), run.path("base_counts"))
    base_totals = write_table(
        base_train.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"),
                                        F.sum(token_count("text")).cast("long").alias("n_tokens")),
        run.path("base_totals"),
    )
    incoming = batch_versions(later)
    write_table(merge_doc_totals(base_totals, base_versions, incoming), run.path("class_totals"))
    return write_table(merge_counts(base_counts, base_versions, incoming), run.path("class_terms"))


def score_new_documents(spark: SparkSession, tables_dir: str, positive: str | None = None,
                        negative: str | None = None, out_dir: str | None = None,
                        model_dir: str | None = None) -> DataFrame:
    """Classify documents outside the train and test folders with a saved two-class model.

    ``model_dir`` names a model folder written by training; without it, a model of
    the pair is trained and saved first.
    """
    run = Run(spark, "score_new_documents", out_dir)
    if model_dir is None:
        p, n = pair(spark, tables_dir, positive, negative)
        model_dir = run.new_path("model")
        fit(training_corpus(spark, tables_dir, [p, n]), p, n, model_dir)
    model = load_model(spark, model_dir)
    unsorted = corpus_from_reads(wire_docs(spark, tables_dir), ~F.col("split").isin("train", "test"))
    return write_table(score(model, unsorted), run.new_path("predictions"))
