"""Jobs of the two-class workflow: train, vectorise, score and evaluate.

Parameters ``positive`` and ``negative`` default to the task with the smallest
``task_id`` in ``class_pairs``.  Only the two classes' folders are read: split
and label are path components, so the filter reaches the Parquet scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from doclabel.operators.counts import (
    class_doc_stats,
    class_term_counts,
    overlap_counts,
    pair_term_table,
    vocabulary as _vocabulary,
)
from doclabel.operators.documents import doc_terms, doc_token_counts
from doclabel.operators.evaluation import evaluate, threshold_counts, with_quality
from doclabel.operators.learning import TENTHS
from doclabel.operators.learning import learning_curve as nested_metrics
from doclabel.operators.model import (
    BinaryModel,
    EmptyClassError,
    fit,
    log_odds_expr,
    predicted_expr,
    score,
    score_parts,
    term_evidence as _term_evidence,
    term_likelihoods as _term_likelihoods,
    write_counted,
)
from doclabel.operators.ranking import positions
from doclabel.operators.selection import metrics_by_vocabulary
from doclabel.plans.common import Run, class_corpus, document_labels, ingest_pair, pair, training_corpus
from doclabel.sources.corpus import test_documents, training_documents
from doclabel.sources.corpus_table import write_table


def _pair_train(spark, tables_dir, positive, negative):
    p, n = pair(spark, tables_dir, positive, negative)
    return p, n, training_corpus(spark, tables_dir, [p, n])


def _fitted(spark: SparkSession, tables_dir: str, job: str, positive, negative, out_dir=None):
    """Ingest the pair's documents, fit the model and return (run, corpus, model)."""
    p, n = pair(spark, tables_dir, positive, negative)
    run = Run(spark, job, out_dir)
    docs = ingest_pair(run, tables_dir, p, n)
    model = fit(training_documents(docs, [p, n]), p, n, run.path("model"))
    return run, docs, model


def vocabulary(spark: SparkSession, tables_dir: str, positive: str | None = None,
               negative: str | None = None) -> DataFrame:
    """Term counts over the training documents of the two classes together."""
    _, _, train = _pair_train(spark, tables_dir, positive, negative)
    return _vocabulary(class_term_counts(train))


def vocabulary_size(spark: SparkSession, tables_dir: str, positive: str | None = None,
                    negative: str | None = None) -> DataFrame:
    """The exact number of distinct training terms of the two classes."""
    _, _, train = _pair_train(spark, tables_dir, positive, negative)
    return _vocabulary(class_term_counts(train)).agg(F.count(F.lit(1)).alias("vocab_size"))


def _two_labels(spark: SparkSession, p: str, n: str) -> DataFrame:
    return spark.createDataFrame([(p, 0), (n, 1)], "label string, class_order int")


def class_mass(spark: SparkSession, tables_dir: str, positive: str | None = None,
               negative: str | None = None) -> DataFrame:
    """Token and line totals of each class's training documents."""
    p, n, train = _pair_train(spark, tables_dir, positive, negative)
    stats = class_doc_stats(train)
    return (
        _two_labels(spark, p, n)
        .join(stats, "label", "left")
        .orderBy("class_order")
        .select(
            "label",
            F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
            F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        )
    )


def _corpus_statistics_frame(spark, p, n, train) -> DataFrame:
    docs = class_doc_stats(train)
    terms = pair_term_table(class_term_counts(train), p, n).agg(
        F.count_if(F.col("n_pos") > 0).alias("pos_terms"),
        F.count_if(F.col("n_neg") > 0).alias("neg_terms"),
        F.count(F.lit(1)).alias("vocab_size"),
    )
    per_class = terms.select(
        F.explode(
            F.array(
                F.struct(F.lit(p).alias("label"), F.col("pos_terms").alias("n_terms"), "vocab_size"),
                F.struct(F.lit(n).alias("label"), F.col("neg_terms").alias("n_terms"), "vocab_size"),
            )
        ).alias("c")
    ).select("c.*")
    return (
        _two_labels(spark, p, n)
        .join(per_class, "label", "left")
        .join(docs, "label", "left")
        .orderBy("class_order")
        .select(
            "label",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
              for c in ("n_docs", "n_tokens", "n_lines", "n_terms", "vocab_size")],
        )
    )


def corpus_statistics(spark: SparkSession, tables_dir: str, positive: str | None = None,
                      negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Per class: documents, tokens, lines, distinct terms and the shared V; written as class_stats."""
    p, n, train = _pair_train(spark, tables_dir, positive, negative)
    run = Run(spark, "corpus_statistics", out_dir)
    return write_table(_corpus_statistics_frame(spark, p, n, train).coalesce(1), run.path("class_stats"))


def prior_odds(spark: SparkSession, tables_dir: str, positive: str | None = None,
               negative: str | None = None) -> DataFrame:
    """ln(D_pos / D_neg) from training document counts, without smoothing."""
    p, n = pair(spark, tables_dir, positive, negative)
    train = document_labels(spark, tables_dir).where((F.col("split") == "train") & F.col("label").isin(p, n))
    counts = {r["label"]: r["n_docs"] for r in train.groupBy("label").count()
              .withColumnRenamed("count", "n_docs").collect()}
    n_pos, n_neg = counts.get(p, 0), counts.get(n, 0)
    if n_pos == 0 or n_neg == 0:
        raise EmptyClassError(f"no training documents for {p if n_pos == 0 else n!r}")
    return spark.createDataFrame(
        [(p, n, n_pos, n_neg, math.log(n_pos / n_neg))],
        "positive string, negative string, n_pos bigint, n_neg bigint, log_prior double",
    )


def train_model(spark: SparkSession, tables_dir: str, positive: str | None = None,
                negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Train the two-class model; writes class_terms and class_stats, returns class_terms.

    The paths of the training documents are written too, so that the model can be continued
    without counting any of them twice.
    """
    run, docs, model = _fitted(spark, tables_dir, "train_model", positive, negative, out_dir)
    write_counted(training_documents(docs, [model.positive, model.negative]), run.path("model"))
    return model.class_terms.select("label", "term", F.col("n").cast("long"))


def vectorize_test_set(spark: SparkSession, tables_dir: str, positive: str | None = None,
                       negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Term vectors of the two classes' test documents, written as one doc_terms table."""
    p, n = pair(spark, tables_dir, positive, negative)
    run = Run(spark, "vectorize_test_set", out_dir)
    test = test_documents(class_corpus(spark, tables_dir, [p, n]), [p, n])
    return write_table(doc_terms(test), run.path("doc_terms"))


def _predictions(run: Run, model: BinaryModel, docs: DataFrame, mass="tokens", mask=False,
                 terms: DataFrame | None = None) -> DataFrame:
    test = test_documents(docs, [model.positive, model.negative])
    if terms is not None:
        test = test.select("doc_path", "label")
    return write_table(score(model, test, mass, mask, terms=terms), run.path("predictions"))


def score_test_documents(spark: SparkSession, tables_dir: str, positive: str | None = None,
                         negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """log_odds and predicted class of every test document of the two classes."""
    run, docs, model = _fitted(spark, tables_dir, "score_test_documents", positive, negative, out_dir)
    return _predictions(run, model, docs)


def _train_and_evaluate(spark, tables_dir, positive, negative, out_dir, mass, mask, job):
    run, docs, model = _fitted(spark, tables_dir, job, positive, negative, out_dir)
    test = test_documents(docs, [model.positive, model.negative])
    terms = write_table(doc_terms(test), run.path("doc_terms"))
    preds = _predictions(run, model, docs, mass, mask, terms)
    metrics = evaluate(preds, model.positive, model.negative)
    return write_table(metrics.coalesce(1), run.path("metrics"))


def train_and_evaluate(spark: SparkSession, tables_dir: str, positive: str | None = None,
                       negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Raw reads to quality figures with the textbook model."""
    return _train_and_evaluate(spark, tables_dir, positive, negative, out_dir,
                               "tokens", False, "train_and_evaluate")


def threshold_metrics(spark: SparkSession, tables_dir: str, positive: str | None = None,
                      negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Metrics with each test document's own score as the decision threshold."""
    run, docs, model = _fitted(spark, tables_dir, "threshold_metrics", positive, negative, out_dir)
    preds = _predictions(run, model, docs)
    counts = threshold_counts(preds, model.positive, model.negative, run.path("thresholds"))
    rows = preds.select("doc_path", "label", "log_odds").join(counts, "log_odds")
    return with_quality(rows, ["doc_path", "label", "log_odds"]).drop("accuracy")


def learning_curve(spark: SparkSession, tables_dir: str, positive: str | None = None,
                   negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Metrics when training on one to ten tenths of each class's training documents.

    Documents are dealt to the tenths in turn, in order of their paths.
    """
    p, n = pair(spark, tables_dir, positive, negative)
    run = Run(spark, "learning_curve", out_dir)
    docs = ingest_pair(run, tables_dir, p, n)
    train = training_documents(docs, [p, n])
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = positions(train.select("doc_path", "label"), ["label"], ["doc_path"], run.path("numbered"), partitions)
    tenths = numbered.select("doc_path", (F.col("_pos") % TENTHS).cast("int").alias("tenth"))
    train = train.select("doc_path", "label", "text").join(tenths, "doc_path")
    metrics = nested_metrics(train, test_documents(docs, [p, n]), p, n, run.path("nested_counts"))
    return write_table(metrics.coalesce(1), run.path("metrics"))


def select_vocabulary(spark: SparkSession, tables_dir: str, positive: str | None = None,
                      negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Metrics when only the 10, 100, ... most informative terms are kept, and with all of them."""
    p, n = pair(spark, tables_dir, positive, negative)
    run = Run(spark, "select_vocabulary", out_dir)
    docs = ingest_pair(run, tables_dir, p, n)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    metrics = metrics_by_vocabulary(
        training_documents(docs, [p, n]), test_documents(docs, [p, n]), p, n, run.path("ranked_terms"), partitions
    )
    return write_table(metrics.coalesce(1), run.path("metrics"))


def train_and_evaluate_compat(spark: SparkSession, tables_dir: str, positive: str | None = None,
                              negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The same run with line totals as class mass and positive-only terms masked."""
    return _train_and_evaluate(spark, tables_dir, positive, negative, out_dir,
                               "lines", True, "train_and_evaluate_compat")


def term_likelihoods(spark: SparkSession, tables_dir: str, positive: str | None = None,
                     negative: str | None = None) -> DataFrame:
    """Smoothed log probability of every vocabulary term in each class."""
    _, _, model = _fitted(spark, tables_dir, "term_likelihoods", positive, negative)
    return _term_likelihoods(model)


def term_evidence(spark: SparkSession, tables_dir: str, positive: str | None = None,
                  negative: str | None = None) -> DataFrame:
    """Each term's contribution to each test document's score."""
    _, docs, model = _fitted(spark, tables_dir, "term_evidence", positive, negative)
    return _term_evidence(model, test_documents(docs, [model.positive, model.negative]))


def masked_term_lookup(spark: SparkSession, tables_dir: str, positive: str | None = None,
                       negative: str | None = None) -> DataFrame:
    """Class counts per vocabulary term with and without positive-only masking."""
    p, n, train = _pair_train(spark, tables_dir, positive, negative)
    t = pair_term_table(class_term_counts(train), p, n)
    return t.select(
        "term", "n_pos", "n_neg",
        F.when(F.col("n_neg") > 0, F.col("n_pos")).otherwise(F.lit(0)).cast("long").alias("n_pos_masked"),
    )


def class_term_overlap(spark: SparkSession, tables_dir: str, positive: str | None = None,
                       negative: str | None = None) -> DataFrame:
    """Distinct terms only in the positive class, only in the negative, and in both."""
    p, n, train = _pair_train(spark, tables_dir, positive, negative)
    return overlap_counts(pair_term_table(class_term_counts(train), p, n))


def mode_comparison(spark: SparkSession, tables_dir: str, positive: str | None = None,
                    negative: str | None = None) -> DataFrame:
    """Scores of every test document under the four switch settings."""
    _, docs, model = _fitted(spark, tables_dir, "mode_comparison", positive, negative)
    parts = score_parts(model, test_documents(docs, [model.positive, model.negative]))
    modes = {
        "default": ("tokens", False),
        "mask": ("tokens", True),
        "lines": ("lines", False),
        "compat": ("lines", True),
    }
    cols = {k: log_odds_expr(model, m, mask) for k, (m, mask) in modes.items()}
    return parts.select(
        "doc_path",
        "label",
        *[cols[k].alias(f"log_odds_{k}") for k in modes],
        *[predicted_expr(model, cols[k]).alias(f"pred_{k}") for k in modes],
    )


def misclassified_documents(spark: SparkSession, tables_dir: str, positive: str | None = None,
                            negative: str | None = None) -> DataFrame:
    """Held-out documents the model gets wrong, with their scores and lengths."""
    _, docs, model = _fitted(spark, tables_dir, "misclassified_documents", positive, negative)
    parts = score_parts(model, test_documents(docs, [model.positive, model.negative]))
    lo = log_odds_expr(model)
    return (
        parts.select("doc_path", "label", predicted_expr(model, lo).alias("predicted"),
                     lo.alias("log_odds"), "n_tokens")
        .where(F.col("predicted") != F.col("label"))
    )


def oov_rates(spark: SparkSession, tables_dir: str, positive: str | None = None,
              negative: str | None = None) -> DataFrame:
    """Share of each test document's tokens outside the two classes' vocabulary."""
    p, n = pair(spark, tables_dir, positive, negative)
    docs = class_corpus(spark, tables_dir, [p, n])
    vocab = class_term_counts(training_documents(docs, [p, n])).select("term").distinct()
    test = test_documents(docs, [p, n])
    known = vocab.withColumn("_known", F.lit(True))
    oov = (
        doc_terms(test)
        .join(known, "term", "left")
        .groupBy("doc_path")
        .agg(F.sum(F.when(F.col("_known").isNull(), F.col("tf")).otherwise(F.lit(0))).alias("n_oov"))
    )
    return (
        doc_token_counts(test)
        .join(oov, "doc_path", "left")
        .select(
            "doc_path",
            "label",
            "n_tokens",
            F.coalesce("n_oov", F.lit(0)).cast("long").alias("n_oov"),
            F.when(F.col("n_tokens") > 0,
                   F.coalesce("n_oov", F.lit(0)) / F.col("n_tokens")).alias("oov_share"),
        )
    )


def most_indicative_terms(spark: SparkSession, tables_dir: str, positive: str | None = None,
                          negative: str | None = None, k: int = 20) -> DataFrame:
    """The k terms with the largest smoothed log-likelihood ratio for each class."""
    _, _, model = _fitted(spark, tables_dir, "most_indicative_terms", positive, negative)
    v = model.vocab_size
    lp_pos = F.log1p("n_pos") - F.lit(math.log(model.pos.n_tokens + v))
    lp_neg = F.log1p("n_neg") - F.lit(math.log(model.neg.n_tokens + v))
    t = model.term_table()
    both = t.select(
        "term",
        F.explode(
            F.array(
                F.struct(F.lit(model.positive).alias("label"), (lp_pos - lp_neg).alias("llr"),
                         F.col("n_pos").alias("n")),
                F.struct(F.lit(model.negative).alias("label"), (lp_neg - lp_pos).alias("llr"),
                         F.col("n_neg").alias("n")),
            )
        ).alias("c"),
    ).select("c.label", "term", "c.llr", "c.n")
    w = Window.partitionBy("label").orderBy(F.col("llr").desc(), F.col("term").asc())
    return (
        both.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("label", F.col("rank").cast("int"), "term", "llr", F.col("n").cast("long"))
    )


def prediction_explanations(spark: SparkSession, tables_dir: str, positive: str | None = None,
                            negative: str | None = None, k: int = 5) -> DataFrame:
    """The k terms with the largest absolute evidence in each test document."""
    _, docs, model = _fitted(spark, tables_dir, "prediction_explanations", positive, negative)
    ev = _term_evidence(model, test_documents(docs, [model.positive, model.negative]))
    w = Window.partitionBy("doc_path").orderBy(F.abs("evidence").desc(), F.col("term").asc())
    return (
        ev.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("doc_path", F.col("rank").cast("int"), "term", "tf", "evidence")
    )

