"""Jobs read an ingested corpus table when the session names one."""

from __future__ import annotations

from doclabel.plans import corpus_jobs, pair_jobs
from doclabel.plans.common import CORPUS_TABLE_SETTING, class_corpus


def test_jobs_use_ingested_table(spark, sf_small, tmp_path):
    expected = sorted(tuple(r) for r in pair_jobs.train_and_evaluate(spark, sf_small).collect())
    ingested = corpus_jobs.ingest_corpus(spark, sf_small, out_dir=str(tmp_path / "ingest"))
    spark.conf.set(CORPUS_TABLE_SETTING, str(tmp_path / "ingest" / "corpus"))
    try:
        plan = class_corpus(spark, sf_small, ["MORAV", "KESTL"])._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(label" in plan or "PartitionFilters: [label" in plan \
            or "label#" in plan.split("PartitionFilters:")[1].split("]")[0]
        got = sorted(tuple(r) for r in pair_jobs.train_and_evaluate(spark, sf_small).collect())
        assert got == expected
        assert corpus_jobs.corpus_scan(spark, sf_small).count() == ingested.count()
    finally:
        spark.conf.unset(CORPUS_TABLE_SETTING)
