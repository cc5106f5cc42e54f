"""Train-and-evaluate as restartable stages.

Each stage writes its table to a fresh folder and, only after that write
succeeded, a marker under ``_done`` naming the folder.  The
fingerprint covers the job parameters and the input files (path, size and
modification time of every file of the input tables), so a marker from a run
over other input or parameters is never found.  On restart a stage with a
marker is reused; a stage without one (never started, stopped half way, or
stale) is built again in a new folder.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doclabel.operators.documents import doc_terms
from doclabel.operators.evaluation import evaluate
from doclabel.operators.model import fit, load_model, score
from doclabel.plans.common import CORPUS_TABLE_SETTING, Run, class_corpus, pair
from doclabel.sources.corpus import test_documents, training_documents
from doclabel.sources.corpus_table import STAGE_PARTITIONS, read_corpus, write_corpus

STAGES = ("corpus", "model", "doc_terms", "predictions", "metrics")


def input_fingerprint(spark: SparkSession, paths: list[str], params: dict) -> str:
    """Digest of the parameters and of every input file's path, size and modification time."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    payload = json.dumps({"params": params, "files": sorted(entries)}, sort_keys=True)
    return hashlib.sha256(payload.encode("utf-8")).hexdigest()[:24]


class StagedRun:
    """Stages of one run folder, reused only when complete for the same fingerprint."""

    def __init__(self, spark: SparkSession, root: str, fingerprint: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fingerprint = fingerprint
        self.reused: list[str] = []
        self.built: list[str] = []

    def _markers(self, stage: str) -> str:
        return f"{self.root}/_done/batch={stage}_{self.fingerprint}"

    def done_folder(self, stage: str) -> str | None:
        # Every attempt at a marker has a folder of its own; one left half written is ignored.
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._markers(stage)}-*/_SUCCESS")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(path)
        return self.spark.read.parquet(found[0].getPath().getParent().toString()).first()["folder"] if found else None

    def stage(self, name: str, build: Callable[[str], None]) -> str:
        """The folder of stage ``name``, built by ``build(folder)`` unless already complete."""
        folder = self.done_folder(name)
        if folder is not None:
            self.reused.append(name)
            return folder
        folder = f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"
        build(folder)
        marker = self.spark.createDataFrame([(name, folder, self.fingerprint)], "stage string, folder string, fp string")
        marker.coalesce(1).write.parquet(f"{self._markers(name)}-{uuid.uuid4().hex[:12]}")
        self.built.append(name)
        return folder


def resume_train_and_evaluate(spark: SparkSession, tables_dir: str, positive: str | None = None,
                              negative: str | None = None, run_dir: str | None = None) -> DataFrame:
    """train_and_evaluate that reuses the completed stages of an earlier run in ``run_dir``."""
    p, n = pair(spark, tables_dir, positive, negative)
    root = run_dir or Run(spark, "resume_train_and_evaluate").dir
    tables = [f"{tables_dir.rstrip('/')}/{t}.parquet" for t in ("wire_docs", "class_pairs")]
    if ingested := spark.conf.get(CORPUS_TABLE_SETTING, None):
        tables.append(ingested)
    fp = input_fingerprint(spark, tables, {"positive": p, "negative": n, "job": "train_and_evaluate"})
    run = StagedRun(spark, root, fp)

    corpus_dir = run.stage("corpus", lambda f: write_corpus(class_corpus(spark, tables_dir, [p, n]), f,
                                                             partition_by=STAGE_PARTITIONS))
    docs = read_corpus(spark, corpus_dir)
    model_dir = run.stage("model", lambda f: fit(training_documents(docs, [p, n]), p, n, f))
    model = load_model(spark, model_dir)
    test = test_documents(docs, [p, n])
    terms_dir = run.stage("doc_terms", lambda f: doc_terms(test).write.mode("errorifexists").parquet(f))
    terms = spark.read.parquet(terms_dir)
    preds_dir = run.stage(
        "predictions",
        lambda f: score(model, test.select("doc_path", "label"), terms=terms).write.mode("errorifexists").parquet(f),
    )
    preds = spark.read.parquet(preds_dir)
    metrics_dir = run.stage("metrics", lambda f: evaluate(preds, p, n).coalesce(1).write.mode("errorifexists").parquet(f))
    return spark.read.parquet(metrics_dir)
