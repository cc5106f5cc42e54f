"""Jobs stopped and continued in the same folder, and inputs that must not be mistaken."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from doclabel.plans import corpus_jobs, maintenance_jobs, pair_jobs, resume, saved_jobs
from doclabel.sources.tables import wire_docs
from doclabel.streaming import jobs as streaming


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture()
def two_halves(spark, sf_tiny, tmp_path):
    """Tables whose read log grows: a function that adds the given half to it."""
    tables = tmp_path / "tables"
    (tables / "wire_docs.parquet").mkdir(parents=True)
    os.symlink(f"{sf_tiny}/class_pairs.parquet", tables / "class_pairs.parquet")
    reads = wire_docs(spark, sf_tiny).orderBy("ingested_at", "read_id").toArrow()
    middle = reads.num_rows // 2

    def add(half: int) -> str:
        part = reads.slice(0, middle) if half == 0 else reads.slice(middle)
        pq.write_table(part, tables / "wire_docs.parquet" / f"part-{half}.parquet")
        return str(tables)

    return add


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
@pytest.mark.parametrize("job", [streaming.stream_daily_intake, streaming.stream_late_reads])
def test_intake_continued_equals_one_run(spark, sf_tiny, two_halves, tmp_path, job, order):
    for half in order:
        got = job(spark, two_halves(half), out_dir=str(tmp_path / "run"))
    assert _rows(got) == _rows(job(spark, sf_tiny)) != []


@pytest.mark.parametrize(
    "job", [streaming.stream_ingest_corpus, streaming.stream_class_term_counts, maintenance_jobs.upsert_corpus_versions]
)
def test_incremental_jobs_continue_in_their_folder(spark, sf_tiny, two_halves, tmp_path, job):
    for half in (0, 1):
        got = job(spark, two_halves(half), out_dir=str(tmp_path / "run"))
    assert _rows(got) == _rows(job(spark, sf_tiny))


def test_stream_scoring_keeps_its_model(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "run")
    first = _rows(streaming.stream_score_documents(spark, sf_tiny, out_dir=out))
    assert _rows(streaming.stream_score_documents(spark, sf_tiny, out_dir=out)) == first
    assert sum(name.startswith("model-") for name in os.listdir(out)) == 1


def test_resume_after_a_half_written_marker(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "run")
    expected = _rows(pair_jobs.train_and_evaluate(spark, sf_tiny))
    assert _rows(resume.resume_train_and_evaluate(spark, sf_tiny, run_dir=out)) == expected
    for name in os.listdir(f"{out}/_done"):
        if "metrics" in name:
            os.rename(f"{out}/_done/{name}/_SUCCESS", f"{out}/_done/{name}/_stopped")
    assert _rows(resume.resume_train_and_evaluate(spark, sf_tiny, run_dir=out)) == expected


def test_an_ingested_table_is_neither_copied_nor_trusted_for_another(spark, sf_tiny, sf_small, tmp_path):
    out = str(tmp_path / "run")
    own = _rows(resume.resume_train_and_evaluate(spark, sf_small, "MORAV", "KESTL", run_dir=out))
    corpus_jobs.ingest_corpus(spark, sf_tiny, out_dir=str(tmp_path / "tiny"))
    n = corpus_jobs.corpus_scan(spark, sf_small).count()
    spark.conf.set("doclabel.corpus.table", str(tmp_path / "tiny/corpus"))
    try:
        other = _rows(resume.resume_train_and_evaluate(spark, sf_small, "MORAV", "KESTL", run_dir=out))
        assert corpus_jobs.ingest_corpus(spark, sf_small).count() == n
    finally:
        spark.conf.unset("doclabel.corpus.table")
    assert other != own


def test_one_class_name_alone_is_an_error(spark, sf_tiny):
    with pytest.raises(ValueError, match="both"):
        pair_jobs.prior_odds(spark, sf_tiny, positive="VELPO")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_reads_no_text_and_training_filters_in_the_scan(spark, sf_tiny):
    from doclabel.plans.common import document_labels, training_corpus

    assert "body" not in _plan(document_labels(spark, sf_tiny).groupBy("label").count())
    assert "EqualTo(split,train)" in _plan(training_corpus(spark, sf_tiny))


def test_saved_model_metrics_by_hand(spark, tmp_path):
    # Made-up model: class A saw "x" 3 times in 2 shares, class B saw "y" once.
    terms = spark.createDataFrame([(1, "A", "x", 2), (2, "A", "x", 1), (1, "B", "y", 1)], "share_id long, label string, term string, n long")
    classes = spark.createDataFrame([(1, "A", 0, 1), (2, "A", 0, 1), (1, "B", 1, 2)], "share_id long, label string, class_no int, n_docs long")
    reads = [(k, f"input/test/{c}/w{k}.txt", "test", c, t) for k, (c, t) in enumerate([("A", "x x"), ("A", "y y"), ("B", "y"), ("B", "x")])]
    reads = spark.createDataFrame(reads, "read_id long, doc_path string, split string, label string, body string").withColumns(
        {"n_bytes": F.lit(1).cast("long"), "modified_at": F.lit("2026-01-01").cast("timestamp"), "ingested_at": F.lit("2026-01-02").cast("timestamp")})
    for name, table in (("saved_terms", terms), ("saved_classes", classes), ("wire_docs", reads)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = saved_jobs.evaluate_saved_model_on_corpus(spark, str(tmp_path)).first().asDict()
    assert found == {"tp": 1, "fp": 1, "tn": 1, "fn": 1, "precision": 0.5, "recall": 0.5, "f1": 0.5, "accuracy": 0.5}
