"""Upserts, stream restarts, resumable stages and incremental counts."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from doclabel.operators import documents
from doclabel.operators.counts import class_term_counts
from doclabel.plans import corpus_jobs, maintenance_jobs, pair_jobs, resume
from doclabel.sources.corpus import corpus_from_reads, training_documents
from doclabel.sources.tables import wire_docs
from doclabel.streaming import jobs as streaming
from tests.oracle import assert_same_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _day_batches(reads, n):
    day = F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("long")
    keyed = reads.withColumn("_d", day)
    days = sorted(r["_d"] for r in keyed.select("_d").distinct().collect())
    size = max(1, len(days) // n + 1)
    return [keyed.where(F.col("_d").isin(days[i:i + size])).drop("_d") for i in range(0, len(days), size)]


def test_upsert_any_order_and_reruns(spark, odd_dir, tmp_path):
    reads = wire_docs(spark, odd_dir)
    batches = _day_batches(reads, 5)
    root = str(tmp_path / "log")
    for i in reversed(range(len(batches))):
        maintenance_jobs.apply_reads(batches[i], root)
    expected = _rows(corpus_from_reads(reads))
    assert _rows(maintenance_jobs.apply_reads(batches[0], root)) == expected
    assert _rows(maintenance_jobs.apply_reads(batches[-1], root)) == expected


def test_upsert_job_equals_corpus(spark, odd_dir):
    got = maintenance_jobs.upsert_corpus_versions(spark, odd_dir)
    assert _rows(got) == _rows(corpus_jobs.corpus_scan(spark, odd_dir))


def test_merge_counts_for_any_cutoff(spark, odd_dir, tmp_path):
    from doclabel.functions.text import token_count

    train = training_documents(corpus_from_reads(wire_docs(spark, odd_dir)))
    expected = _rows(class_term_counts(train))
    totals = _rows(train.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"),
                                              F.sum(token_count("text")).cast("long").alias("n_tokens")))
    for i, cutoff in enumerate(("2026-01-01 00:00:00", "2026-03-15 12:00:00", "2027-01-01 00:00:00")):
        out = str(tmp_path / f"run{i}")
        got = maintenance_jobs.merge_model_counts(spark, odd_dir, cutoff=cutoff, out_dir=out)
        assert _rows(got) == expected, cutoff
        assert _rows(spark.read.parquet(out + "/class_totals")) == totals, cutoff


def _write_source_files(spark, reads, folder, parts):
    os.makedirs(folder, exist_ok=True)
    for i, batch in enumerate(_day_batches(reads, parts)):
        table = batch.toArrow()
        pq.write_table(table, os.path.join(folder, f"reads-{i:03d}.parquet"))


def test_stream_ingest_resumes_without_loss_or_duplicates(spark, odd_dir, tmp_path):
    reads = wire_docs(spark, odd_dir)
    batches = _day_batches(reads, 6)
    src = str(tmp_path / "src")
    os.makedirs(src)
    root, ckpt = str(tmp_path / "versions"), str(tmp_path / "ckpt")
    half = len(batches) // 2
    for i, b in enumerate(batches[:half]):
        pq.write_table(b.toArrow(), os.path.join(src, f"reads-{i:03d}.parquet"))
    streaming.ingest_stream(streaming.read_log_stream(spark, src, 1), root, ckpt)
    for i, b in enumerate(batches[half:], start=half):
        pq.write_table(b.toArrow(), os.path.join(src, f"reads-{i:03d}.parquet"))
    streaming.ingest_stream(streaming.read_log_stream(spark, src, 1), root, ckpt)
    # A stream that stopped before it noted its last batch as done repeats that batch and adds nothing.
    n_rows = spark.read.parquet(root).count()
    for name in (f"{len(batches) - 1}", f".{len(batches) - 1}.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    corpus = streaming.ingest_stream(streaming.read_log_stream(spark, src, 1), root, ckpt)
    assert spark.read.parquet(root).count() == n_rows
    assert _rows(corpus) == _rows(corpus_from_reads(reads))


def test_stream_counts_follow_replaced_versions(spark, odd_dir, tmp_path):
    reads = wire_docs(spark, odd_dir)
    src = str(tmp_path / "src")
    _write_source_files(spark, reads, src, 6)
    vectors, checkpoint = str(tmp_path / "vectors"), str(tmp_path / "ck")
    counts = streaming.count_stream(streaming.read_log_stream(spark, src, 2), vectors, checkpoint)
    expected = _rows(class_term_counts(training_documents(corpus_from_reads(reads))))
    assert _rows(counts) == expected
    # A stream that stopped before it noted its last batch as done repeats that batch.
    last = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    counts = streaming.count_stream(streaming.read_log_stream(spark, src, 2), vectors, checkpoint)
    assert _rows(counts) == expected


def test_stream_scores_equal_batch_scores(spark, sf_small):
    got = streaming.stream_score_documents(spark, sf_small, max_files_per_trigger=1)
    assert_same_rows(got, pair_jobs.score_test_documents(spark, sf_small).toPandas())


def test_resume_reuses_complete_stages(spark, sf_tiny, tmp_path):
    run_dir = str(tmp_path / "run")
    first = _rows(resume.resume_train_and_evaluate(spark, sf_tiny, run_dir=run_dir))
    folders = sorted(os.listdir(run_dir))
    second = _rows(resume.resume_train_and_evaluate(spark, sf_tiny, run_dir=run_dir))
    assert first == second == _rows(pair_jobs.train_and_evaluate(spark, sf_tiny))
    assert sorted(os.listdir(run_dir)) == folders


def test_resume_rebuilds_partial_and_stale_stages(spark, sf_tiny, tmp_path, monkeypatch):
    run_dir = str(tmp_path / "run")
    os.makedirs(os.path.join(run_dir, "corpus-halfwritten"))
    with open(os.path.join(run_dir, "corpus-halfwritten", "part-0.parquet"), "w") as fh:
        fh.write("made-up partial output")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(resume, "score", stop)
    with pytest.raises(RuntimeError):
        resume.resume_train_and_evaluate(spark, sf_tiny, run_dir=run_dir)
    monkeypatch.undo()
    done = sorted(os.listdir(os.path.join(run_dir, "_done")))
    assert [d.removeprefix("batch=").rsplit("_", 1)[0] for d in done] == ["corpus", "doc_terms", "model"]
    got = _rows(resume.resume_train_and_evaluate(spark, sf_tiny, run_dir=run_dir))
    assert got == _rows(pair_jobs.train_and_evaluate(spark, sf_tiny))
    corpora = [d for d in os.listdir(run_dir) if d.startswith("corpus-") and d != "corpus-halfwritten"]
    assert len(corpora) == 1
    # Other parameters make every stage stale.
    resume.resume_train_and_evaluate(spark, sf_tiny, "KESTL", "MORAV", run_dir=run_dir)
    corpora = [d for d in os.listdir(run_dir) if d.startswith("corpus-") and d != "corpus-halfwritten"]
    assert len(corpora) == 2


def test_daily_intake_emits_each_day_once_after_it_closes(spark, odd_dir, tmp_path):
    from doclabel.operators.quality import DAY_MICROS
    from doclabel.plans.reference_sql import STREAM_DAILY_INTAKE_SQL
    from tests.oracle import duck_rows

    reads = wire_docs(spark, odd_dir)
    _write_source_files(spark, reads, str(tmp_path / "wire_docs.parquet"), 8)
    out = str(tmp_path / "run")
    final = streaming.stream_daily_intake(spark, str(tmp_path), out_dir=out, max_files_per_trigger=1)
    assert_same_rows(final, duck_rows(odd_dir, STREAM_DAILY_INTAKE_SQL))
    # Exactly the days that had closed a day before the newest read are emitted, each once and complete.
    newest = spark.read.parquet(f"{out}/on_time").agg(F.unix_micros(F.max("ingested_at"))).first()[0]
    closed = [r for r in _rows(final) if (r[0].toordinal() - 719163 + 5) * DAY_MICROS <= newest - 1]
    assert _rows(spark.read.parquet(f"{out}/closed_days")) == closed != []


def test_saved_model_scores_new_documents_like_the_model_in_memory(spark, sf_small, tmp_path):
    from doclabel.operators.model import fit, score
    from doclabel.plans.common import class_corpus

    got = maintenance_jobs.score_new_documents(spark, sf_small, out_dir=str(tmp_path / "run"))
    docs = class_corpus(spark, sf_small, ["MORAV", "KESTL"])
    model = fit(training_documents(docs, ["MORAV", "KESTL"]), "MORAV", "KESTL", str(tmp_path / "mem"))
    unsorted = corpus_from_reads(wire_docs(spark, sf_small), ~F.col("split").isin("train", "test"))
    assert got.count() == unsorted.count() > 0
    assert_same_rows(got, score(model, unsorted).toPandas())


def test_larger_batches_of_a_stream_are_counted_by_more_tasks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(documents, "COUNTED_AT_ONCE", 10)
    batch = wire_docs(spark, odd_dir).limit(20).select(
        "read_id", "doc_path", F.lit("train").alias("split"), "label", F.lit("wool tea " * 5).alias("body"), "modified_at", "ingested_at"
    )
    plan = streaming.term_vectors(batch)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(doc_path#\d+, 90\)", plan)
