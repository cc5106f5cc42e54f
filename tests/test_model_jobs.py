"""Thresholds, learning curves and saved models on small corpora made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from doclabel import cli
from doclabel.operators.evaluation import evaluate, threshold_counts
from doclabel.operators.learning import learning_curve
from doclabel.operators.model import EmptyClassError, continue_model, fit, load_model, score, write_counted
from doclabel.operators.term_join import join_terms
from doclabel.plans import corpus_jobs, pair_jobs, saved_jobs

SCHEMA = "doc_path string, label string, text string"


def _documents(seed: int, n: int) -> list[tuple[str, str, str]]:
    """Documents whose words hint at their class, some without any word."""
    r = random.Random(seed)
    words = {"A": "wool wheat coal gold tea".split(), "B": "tea rice gold silk salt".split()}
    return [(f"{seed}/{i:03d}", c, " ".join(r.choice(words[c if r.random() < 0.6 else "AB"[i % 2]]) + str(r.randrange(3))
             for _ in range(r.randrange(7)))) for i in range(n) for c in [r.choice("AAB")]]


def test_threshold_counts_equal_a_double_loop(spark, tmp_path):
    r = random.Random(1)
    scores = [round(r.uniform(-3, 3), 1) for _ in range(120)] + [0.5, 0.5 + 4e-7, 0.5 + 8e-7, 0.5 + 1.2e-6, -9.0, 9.0]
    rows = [(r.choice("AB"), s) for s in scores]
    found = threshold_counts(spark.createDataFrame(rows, "label string, log_odds double"), "A", "B", str(tmp_path / "points"))
    found = {x["log_odds"]: (x["tp"], x["fp"], x["tn"], x["fn"]) for x in found.collect()}
    total = [sum(label == c for label, _ in rows) for c in "AB"]
    expected = {}
    for t in set(scores):
        tp, fp = (sum(label == c and s >= t - 1e-6 for label, s in rows) for c in "AB")
        expected[t] = (tp, fp, total[1] - fp, total[0] - tp)
    assert found == expected


def test_every_point_of_the_learning_curve_equals_a_model_of_its_own(spark, tmp_path):
    train, test = _documents(2, 57), _documents(3, 40)
    place = {c: {p: k for k, p in enumerate(sorted(p for p, label, _ in train if label == c))} for c in "AB"}
    rows = [(p, c, text, place[c][p] % 10) for p, c, text in train]
    test = spark.createDataFrame(test, SCHEMA)
    docs = spark.createDataFrame(rows, SCHEMA + ", tenth int")
    curve = {r["tenths"]: r for r in learning_curve(docs, test, "A", "B", str(tmp_path / "counts")).collect()}
    assert sorted(curve) == list(range(1, 11))
    for k in (1, 2, 5, 10):
        model = fit(docs.where(F.col("tenth") < k), "A", "B", str(tmp_path / f"model{k}"))
        expected = evaluate(score(model, test), "A", "B").first()
        assert tuple(curve[k])[3:] == tuple(expected)
        assert (curve[k]["n_train_docs"], curve[k]["vocab_size"]) == (model.pos.n_docs + model.neg.n_docs, model.vocab_size)
    assert len({tuple(r)[3:] for r in curve.values()}) > 1


def test_learning_curve_without_words_or_without_a_class(spark, tmp_path):
    test = spark.createDataFrame([("t", "A", "wool")], SCHEMA)
    blank = spark.createDataFrame([("a", "A", " ", 0), ("b", "B", "", 0)], SCHEMA + ", tenth int")
    rows = learning_curve(blank, test, "A", "B", str(tmp_path / "blank")).collect()
    assert len(rows) == 10 and all(set(tuple(r)[3:]) == {None} and r["vocab_size"] == 0 for r in rows)
    with pytest.raises(EmptyClassError):
        learning_curve(blank.where("label = 'A'"), test, "A", "B", str(tmp_path / "one"))


def test_jobs_agree_with_training_and_evaluation(spark, sf_tiny):
    expected = pair_jobs.train_and_evaluate(spark, sf_tiny).first()
    last = pair_jobs.learning_curve(spark, sf_tiny).where("tenths = 10").first()
    assert tuple(last)[3:] == tuple(expected)
    rows = pair_jobs.threshold_metrics(spark, sf_tiny).orderBy(F.desc("log_odds")).collect()
    assert (rows[-1]["tn"], rows[-1]["fn"]) == (0, 0)
    assert {r["tp"] + r["fp"] + r["tn"] + r["fn"] for r in rows} == {len(rows)}
    saved = saved_jobs.evaluate_saved_model_on_corpus(spark, sf_tiny).first()
    pos, neg = saved_jobs.compare_with_saved_model(spark, sf_tiny).collect()
    assert pos["n_both_right"] + pos["n_only_saved_right"] == saved["tp"]
    assert neg["n_both_right"] + neg["n_only_saved_right"] == saved["tn"]
    for r in (pos, neg):
        assert sum(tuple(r)[2:]) == r["n_docs"]


def test_a_continued_model_equals_one_trained_on_everything(spark, tmp_path):
    first, more = _documents(5, 30), _documents(6, 25)
    old, new = spark.createDataFrame(first, SCHEMA), spark.createDataFrame(more + [("x", "C", "other class")], SCHEMA)
    folders = {name: str(tmp_path / name) for name in ("start", "once", "again", "whole")}
    model = fit(old, "A", "B", folders["start"])
    write_counted(old, folders["start"])

    def register(name):
        return spark.read.parquet(f"{folders[name]}/counted")

    continue_model(model, old.unionByName(new), register("start"), folders["once"])
    continue_model(load_model(spark, folders["once"]), new, register("once"), folders["again"])
    fit(old.unionByName(new), "A", "B", folders["whole"])
    tables = [{t: sorted(map(tuple, spark.read.parquet(f"{folders[f]}/{t}").collect())) for t in ("class_terms", "class_stats")}
              for f in ("once", "again", "whole")]
    assert tables[0] == tables[1] == tables[2]


def test_long_terms_are_not_broadcast(spark):
    docs = spark.createDataFrame([(f"d{i}", f"t{i % 5}" + "x" * 300, i) for i in range(40)], "doc_path string, term string, tf long")
    terms = spark.createDataFrame([(f"t{i}" + "x" * 300, i + 1) for i in range(4)], "term string, n long")
    spark.conf.set("doclabel.broadcast.maxBytes", "1000")
    try:
        shuffled = join_terms(docs, terms, 4, "n", 10)
    finally:
        spark.conf.unset("doclabel.broadcast.maxBytes")
    whole = join_terms(docs, terms, 4, "n", 10)
    assert "_salt" in shuffled._jdf.queryExecution().toString() and "_salt" not in whole._jdf.queryExecution().toString()
    assert sorted(map(str, shuffled.select("doc_path", "n").collect())) == sorted(map(str, whole.select("doc_path", "n").collect()))


def test_a_folder_of_text_files_becomes_a_corpus_to_train_on(spark, tmp_path):
    texts = {
        "input/train/01/a+b.txt": "wool wheat\r\nwool ", "input/train/01/empty.txt": "", "input/train/B b/w%20x.txt": "tea\rrice",
        "input/test/01/é 1.txt": " wool", "input/test/B b/t.txt": "tea",
    }
    skipped = {"input/train/01/.a.txt.crc": "junk", "input/train/01/_tmp.a": "junk", "input/unsorted/01/u.txt": "wool", "other/x.txt": "no"}
    for path, text in (texts | skipped).items():
        file = tmp_path / "files" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
    out = tmp_path / "out"
    rows = corpus_jobs.ingest_text_folder(spark, None, str(tmp_path / "files"), out_dir=str(out)).collect()
    assert {r["doc_path"]: r["text"] for r in rows} == texts
    assert all(r["doc_path"] == f"input/{r['split']}/{r['label']}/{r['file_name']}" for r in rows)
    assert os.path.isdir(out / "corpus" / "split=train" / "label=01")
    spark.conf.set("doclabel.corpus.table", str(out / "corpus"))
    try:
        metrics = pair_jobs.train_and_evaluate(spark, "unused", positive="01", negative="B b").first()
    finally:
        spark.conf.unset("doclabel.corpus.table")
    assert (metrics["tp"], metrics["tn"], metrics["fp"], metrics["fn"]) == (1, 1, 0, 0)


def test_saved_models_from_the_command_line(spark, sf_tiny, tmp_path):
    run, out = str(tmp_path / "run"), str(tmp_path / "metrics")
    assert cli.main(["train_model", "--tables", sf_tiny, "--run-dir", run, "--out", str(tmp_path / "terms")]) == 0
    assert cli.main(["evaluate_saved_model_on_corpus", "--tables", sf_tiny, "--model-dir", f"{run}/model", "--out", out]) == 0
    assert tuple(spark.read.parquet(out).first()) == tuple(pair_jobs.train_and_evaluate(spark, sf_tiny).first())
    same = saved_jobs.continue_saved_model(spark, sf_tiny, model_dir=f"{run}/model")
    assert same.exceptAll(spark.read.parquet(str(tmp_path / "terms"))).count() == 0
    with pytest.raises(SystemExit):
        cli.main(["word_count", "--tables", sf_tiny, "--model-dir", run])
