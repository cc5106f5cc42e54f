"""Structured Streaming over the read log: ingestion, counts, scoring and daily intake.

Every stream reads the log with a file source, and its checkpoint records progress.
What arrives is appended to a Parquet table, and an ordinary aggregation takes the newest
version of each path from it.  A batch repeated after a stop therefore changes nothing.
Intake days are windows of Spark's streaming state, closed by its watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.functions.text import tokens
from doclabel.operators.documents import by_document, counting_tasks
from doclabel.operators.model import BinaryModel, fit, load_model, log_odds_expr, predicted_expr, score_parts
from doclabel.operators.quality import DAY_MICROS
from doclabel.plans.common import Run, pair, training_corpus
from doclabel.plans.resume import StagedRun, input_fingerprint
from doclabel.sources.corpus import (
    VERSION_COLUMNS,
    batch_versions,
    corpus_from_reads,
    newest_reads,
    visible_reads,
)
from doclabel.sources.corpus_table import write_table

DAYS_OPEN = 4
# How far reads may lag behind newer ones and still count in a day's emitted row.
READ_DISORDER = "1 day"
# Term counts of one version of a document; a document without terms has one null term.
TERM_VECTORS = (
    "doc_path string, label string, modified_at timestamp, ingested_at timestamp, read_id long, "
    "terms array<struct<term string, n long>>"
)
SCORES = (
    "doc_path string, label string, log_odds double, predicted string, "
    "modified_at timestamp, ingested_at timestamp, read_id long"
)


def stream_source_path(path: str) -> str:
    """A file-source path for ``path``; a single file becomes a glob matching only it."""
    if path.endswith(".parquet") and not path.endswith("/"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The read log at ``path`` (a Parquet file or folder of files) as a stream."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def _run_to_end(stream: DataFrame, handler, checkpoint: str, timeout: float | None = None) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()


def append_stream(rows: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Append the available rows of a stream to the Parquet table in ``folder``; returns the whole table.

    Spark's file sink lists the files of every finished batch beside them and readers follow
    that list, so a batch repeated after a stop adds nothing twice.
    """
    query = (
        rows.writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def ingest_stream(stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """The corpus after the available reads of ``stream`` are appended to those in ``folder``."""
    return corpus_from_reads(append_stream(visible_reads(stream).select(*VERSION_COLUMNS), folder, checkpoint))


def stream_ingest_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the read log as a stream into the corpus table, newest version per path."""
    run = Run(spark, "stream_ingest_corpus", out_dir)
    stream = read_log_stream(spark, f"{tables_dir}/wire_docs.parquet", max_files_per_trigger)
    return write_table(ingest_stream(stream, run.path("reads"), run.path("checkpoint")), run.new_path("corpus"))


def stream_batches(stream: DataFrame, compute, schema: str, folder: str, checkpoint: str) -> DataFrame:
    """Append ``compute(batch)`` for the available micro-batches to ``folder``; returns the whole table.

    A batch repeated after a stop is appended again, so readers take one row per key.
    """
    spark = stream.sparkSession
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    _run_to_end(stream, lambda batch, _: compute(batch).write.mode("append").parquet(folder), checkpoint)
    return spark.read.schema(schema).parquet(folder)


def term_vectors(batch: DataFrame) -> DataFrame:
    """Term counts of the newest version of each training document in ``batch``."""
    version = ["doc_path", "label", "modified_at", "ingested_at", "read_id"]
    train = batch.where(F.col("split") == "train")
    docs = by_document(batch_versions(train), counting_tasks(train, "body"))
    terms = docs.select(*version, F.explode_outer(tokens(F.coalesce("body", F.lit("")))).alias("term"))
    counts = terms.groupBy(*version, "term").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*version).agg(F.collect_list(F.struct("term", "n")).alias("terms"))


def count_stream(stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Training term counts per class after the available reads of ``stream``.

    Documents are tokenized once, as they arrive.  Only the newest version of a path is
    summed, so the counts of a replaced one drop out.
    """
    vectors = stream_batches(stream, term_vectors, TERM_VECTORS, folder, checkpoint)
    terms = newest_reads(vectors, ["doc_path", "label", "terms"]).select("label", F.explode("terms").alias("t"))
    return terms.where("t.term is not null").groupBy("label", "t.term").agg(F.sum("t.n").alias("n"))


def stream_class_term_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Training term counts per class kept current while reads stream in."""
    run = Run(spark, "stream_class_term_counts", out_dir)
    stream = read_log_stream(spark, f"{tables_dir}/wire_docs.parquet", max_files_per_trigger)
    counts = count_stream(stream, run.path("vectors"), run.path("checkpoint"))
    return write_table(counts, run.new_path("class_terms"))


def score_batch(model: BinaryModel, batch: DataFrame) -> DataFrame:
    """Scores of the newest version of each of the pair's test documents in ``batch``."""
    of_pair = (F.col("split") == "test") & F.col("label").isin(model.positive, model.negative)
    versions = batch_versions(batch.where(of_pair))
    parts = score_parts(model, versions.select("doc_path", "label", F.coalesce("body", F.lit("")).alias("text")))
    lo = log_odds_expr(model)
    return parts.join(versions.select("doc_path", "modified_at", "ingested_at", "read_id"), "doc_path").select(
        "doc_path", "label", lo.alias("log_odds"), predicted_expr(model, lo).alias("predicted"),
        "modified_at", "ingested_at", "read_id",
    )


def stream_score_documents(spark: SparkSession, tables_dir: str, positive: str | None = None,
                           negative: str | None = None, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the pair's test documents as their reads stream in, newest version wins.

    The model is trained once for each pair and output folder; a later run there uses it again.
    """
    p, n = pair(spark, tables_dir, positive, negative)
    run = Run(spark, "stream_score_documents", out_dir)
    stages = StagedRun(spark, run.dir, input_fingerprint(spark, [], {"positive": p, "negative": n}))
    model = load_model(spark, stages.stage("model", lambda f: fit(training_corpus(spark, tables_dir, [p, n]), p, n, f)))
    stream = read_log_stream(spark, f"{tables_dir}/wire_docs.parquet", max_files_per_trigger)
    scores = stream_batches(stream, lambda batch: score_batch(model, batch), SCORES, run.path("scores"), run.path("checkpoint"))
    newest = newest_reads(scores, ["doc_path", "label", "log_odds", "predicted"])
    return write_table(newest, run.new_path("predictions"))


def utc_day(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def day_close_micros(day: F.Column) -> F.Column:
    """Micros since the epoch at which a day's intake window closes (midnight UTC of day + 4)."""
    return (F.unix_date(day).cast("long") + F.lit(DAYS_OPEN)) * F.lit(DAY_MICROS)


def is_late() -> F.Column:
    """Whether a read arrived after the intake window of its file's day had closed."""
    return F.unix_micros("ingested_at") > day_close_micros(utc_day("modified_at"))


def closed_days(reads: DataFrame) -> DataFrame:
    """(day, label, n_reads, n_paths) of a stream of on-time ``reads``, each day once it has closed.

    A day is the four-day window of arrival times that starts with it.  Spark keeps the open
    windows in its streaming state and emits one when the watermark passes its end.
    """
    day = F.unix_date(utc_day("modified_at")).cast("long") * F.lit(DAY_MICROS)
    # A read that arrives just as its day closes is on time; windows leave out their end.
    arrived = F.timestamp_micros(F.greatest(F.unix_micros("ingested_at") - 1, day))
    days = (
        reads.withColumn("arrived", arrived)
        .withWatermark("arrived", READ_DISORDER)
        .dropDuplicates(["read_id", "arrived"])
        .select("label", "doc_path", day.alias("day"), F.window("arrived", f"{DAYS_OPEN} days", "1 day").alias("open"))
        .where(F.unix_micros("open.start") == F.col("day"))
    )
    paths = days.groupBy("open", "label", "doc_path").agg(F.count(F.lit(1)).alias("n"))
    rows = paths.groupBy("open", "label").agg(F.sum("n").alias("n_reads"), F.count(F.lit(1)).alias("n_paths"))
    return rows.select(utc_day("open.start").alias("day"), "label", "n_reads", "n_paths")


def stream_daily_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads per modification day and class; each day closes four UTC midnights after it starts.

    On-time reads are appended to ``on_time``, and the row of each day to ``closed_days``
    once it has closed.  The result counts all on-time reads, so it also holds the days
    still open when the available input ends, and reads that came far out of order.
    """
    run = Run(spark, "stream_daily_intake", out_dir)
    stream = read_log_stream(spark, f"{tables_dir}/wire_docs.parquet", max_files_per_trigger)
    on_time = stream.where(~is_late()).select("read_id", "doc_path", "label", "modified_at", "ingested_at")
    reads = append_stream(on_time, run.path("on_time"), run.path("checkpoint"))
    arriving = spark.readStream.schema(reads.schema).parquet(run.path("on_time"))
    append_stream(closed_days(arriving), run.path("closed_days"), run.path("days_checkpoint"))
    once = reads.dropDuplicates(["read_id"]).withColumn("day", utc_day("modified_at"))
    return once.groupBy("day", "label").agg(
        F.count(F.lit(1)).alias("n_reads"), F.count_distinct("doc_path").alias("n_paths")
    )


def stream_late_reads(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads that arrived after their day's intake window had closed."""
    run = Run(spark, "stream_late_reads", out_dir)
    stream = read_log_stream(spark, f"{tables_dir}/wire_docs.parquet", max_files_per_trigger)
    late = stream.where(is_late()).select("read_id", "doc_path", "label", "modified_at", "ingested_at")
    return append_stream(late, run.path("late"), run.path("checkpoint")).dropDuplicates(["read_id"])
