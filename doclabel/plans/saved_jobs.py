"""Jobs that use, compare or continue a two-class model saved earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.operators.evaluation import evaluate
from doclabel.operators.documents import doc_terms
from doclabel.operators.model import BinaryModel, ClassStats, continue_model, fit, load_model, score
from doclabel.plans.common import Run, class_corpus, ingest_pair, training_corpus
from doclabel.sources.corpus import test_documents, training_documents
from doclabel.sources.corpus_table import write_table
from doclabel.sources.export import path_exists
from doclabel.sources.tables import read_table


def model_from_shares(terms: DataFrame, classes: DataFrame, out_dir: str) -> BinaryModel:
    """The model held by count tables whose rows come from several shares of the training data.

    ``terms``: label, term, n; ``classes``: label, class_no (0 positive, 1 negative),
    n_docs.  Counts of different shares add up.  Line totals are not saved, so
    the model scores with token totals only.
    """
    rows = classes.groupBy("class_no", "label").agg(F.sum("n_docs").alias("n_docs")).orderBy("class_no").collect()
    if [r["class_no"] for r in rows] != [0, 1]:
        raise ValueError("the saved model must have one class 0 and one class 1")
    labels = [r["label"] for r in rows]
    counts = [F.coalesce(F.sum(F.when(F.col("label") == c, F.col("n"))), F.lit(0)).alias(k)
              for c, k in zip(labels, ("n_pos", "n_neg"))]
    pairs = write_table(terms.where(F.col("label").isin(*labels)).groupBy("term").agg(*counts), out_dir)
    totals = pairs.agg(
        F.count("*").alias("v"), F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"),
        F.count_if(F.col("n_pos") > 0).alias("t_pos"), F.count_if(F.col("n_neg") > 0).alias("t_neg")).first()
    stats = [ClassStats(r["label"], r["n_docs"], totals[f"n_{k}"] or 0, 0, totals[f"t_{k}"])
             for r, k in zip(rows, ("pos", "neg"))]
    return BinaryModel(stats[0], stats[1], totals["v"], terms.select("label", "term", "n"), pairs).validate()


def saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None, run: Run) -> BinaryModel:
    """The model in ``model_dir``, a folder written by training, or that of the tables ``saved_terms`` and ``saved_classes``."""
    if model_dir is not None:
        return load_model(spark, model_dir)
    return model_from_shares(read_table(spark, tables_dir, "saved_terms"),
                             read_table(spark, tables_dir, "saved_classes"), run.new_path("term_table"))


def evaluate_saved_model_on_corpus(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                                   out_dir: str | None = None) -> DataFrame:
    """Metrics of a saved model on the current test documents of its two classes.

    The model is read from ``model_dir``, a folder written by training, or from the
    tables ``saved_terms`` and ``saved_classes``.
    """
    run = Run(spark, "evaluate_saved_model_on_corpus", out_dir)
    model = saved_model(spark, tables_dir, model_dir, run)
    labels = [model.positive, model.negative]
    predictions = score(model, test_documents(class_corpus(spark, tables_dir, labels), labels))
    return evaluate(write_table(predictions, run.new_path("predictions")), *labels)


def compare_with_saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Test documents that a newly trained model gains and loses against a saved one, per class.

    Both models score the same term vectors, which are counted once.
    """
    run = Run(spark, "compare_with_saved_model", out_dir)
    saved = saved_model(spark, tables_dir, model_dir, run)
    labels = [saved.positive, saved.negative]
    docs = ingest_pair(run, tables_dir, *labels)
    new = fit(training_documents(docs, labels), *labels, run.path("model"))
    test = test_documents(docs, labels)
    terms = write_table(doc_terms(test), run.path("doc_terms"))
    test = test.select("doc_path", "label")
    right = (F.col("predicted") == F.col("label")).alias("right")
    by_saved, by_new = (score(model, test, terms=terms).select("doc_path", "label", right) for model in (saved, new))
    both = by_saved.withColumnRenamed("right", "saved").join(by_new.select("doc_path", F.col("right").alias("new")), "doc_path")
    cases = {"n_docs": F.lit(True), "n_both_right": F.expr("saved and new"), "n_only_saved_right": F.expr("saved and not new"),
             "n_only_new_right": F.expr("new and not saved"), "n_both_wrong": F.expr("not saved and not new")}
    counts = both.groupBy("label").agg(*[F.count_if(case).alias(name) for name, case in cases.items()])
    classes = spark.createDataFrame([(label,) for label in labels], "label string")
    return write_table(classes.join(counts, "label", "left").fillna(0).coalesce(1), run.path("comparison"))


def continue_saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Add the current training documents to a saved model's counts; returns label, term, n.

    The continued model is written to the run's folder ``model`` and can itself be loaded
    and continued: it remembers which documents it has counted.  A model whose
    folder does not say so, or that comes as tables, counts all documents as new.
    """
    run = Run(spark, "continue_saved_model", out_dir)
    model = saved_model(spark, tables_dir, model_dir, run)
    has_register = model_dir is not None and path_exists(spark, f"{model_dir}/counted")
    counted = spark.read.parquet(f"{model_dir}/counted") if has_register else None
    train = training_corpus(spark, tables_dir, [model.positive, model.negative])
    return continue_model(model, train, counted, run.path("model")).class_terms.select("label", "term", "n")
