"""A many-class model trained on labelled and unsorted documents together.

Expectation maximisation: every unsorted document counts in each class with its
probability there, and the probabilities come from those counts.  Each round
writes the added counts and the new probabilities, so a lost executor repeats at most one
round.  There can be many rounds, so their joins shuffle and broadcast nothing: only one
number per class reaches the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.functions.text import token_count
from doclabel.operators.documents import counting_tasks, doc_terms
from doclabel.operators.model import EmptyClassError
from doclabel.operators.multiclass import fit_classes
from doclabel.operators.term_join import join_salted, salted
from doclabel.sources.corpus_table import write_table

# Probabilities that change by less than this are final.
SETTLED = 1e-6
LEAST_COUNT = 0.5


def _probabilities(docs: DataFrame, vectors: DataFrame, counts: DataFrame, n_occurrences: int,
                   log_docs: list[float], log_mass: list[float]) -> DataFrame:
    """``docs`` (doc_path, n_tokens, p) with new ``p``, and the largest ``change`` of a document's probabilities."""
    k = range(len(log_docs))
    weights = counts.select("term", "total", F.transform("n", F.log1p).alias("w"))
    joined = join_salted(vectors, weights.hint("merge"), "total", n_occurrences)
    sums = joined.groupBy("doc_path").agg(*[F.sum(F.col("tf") * F.col("w")[i]).alias(f"sum{i}") for i in k])
    scores = [
        F.lit(log_docs[i]) + F.coalesce(F.col(f"sum{i}"), F.lit(0.0)) - F.col("n_tokens") * F.lit(log_mass[i]) for i in k
    ]
    return (
        docs.join(sums.hint("merge"), "doc_path", "left")
        .select("doc_path", "n_tokens", F.col("p").alias("old"), F.array(*scores).alias("scores"))
        .withColumn("best", F.array_max("scores"))
        .withColumn("odds", F.expr("transform(scores, s -> exp(s - best))"))
        .withColumn("total", F.expr("aggregate(odds, 0D, (a, b) -> a + b)"))
        .withColumn("p", F.expr("transform(odds, o -> o / total)"))
        .select("doc_path", "n_tokens", "p", F.expr("array_max(zip_with(p, old, (a, b) -> abs(a - b)))").alias("change"))
    )


def train_with_unsorted(train: DataFrame, unsorted: DataFrame, path: str) -> DataFrame:
    """(label, term, n): weighted term counts of at least 0.5, written below ``path`` with the class totals.

    ``train`` has label and text, ``unsorted`` doc_path (one row each) and text.  The classes are
    those of ``train``; the vocabulary is that of both.
    """
    spark = train.sparkSession
    table = fit_classes(train, f"{path}/labelled")
    k = range(len(table.labels))
    vectors = write_table(doc_terms(unsorted, ("doc_path",), counting_tasks(unsorted)), f"{path}/vectors")
    nothing = F.array(*[F.lit(0.0) for _ in k])
    labelled = table.weights.select("term", F.expr("transform(_w, w -> round(expm1(w)))").alias("labelled"))
    terms = write_table(
        vectors.groupBy("term").agg(F.sum("tf").alias("total")).join(labelled.hint("merge"), "term", "left"), f"{path}/terms"
    )
    found = terms.agg(
        F.count_if(F.col("labelled").isNull()).alias("new"), F.sum("total").alias("total")
    ).first()
    vocab_size = table.vocab_size + found["new"]
    if not table.labels or not vocab_size:
        raise EmptyClassError("no class has training documents, or no document has a token")

    n_occurrences = found["total"] or 0
    vectors = write_table(salted(vectors, terms.select("term", "total"), "total", n_occurrences), f"{path}/salted_vectors")
    base = F.coalesce("labelled", nothing)
    counts = terms.select("term", "total", base.alias("n"))
    docs = unsorted.select("doc_path", token_count("text").alias("n_tokens"), nothing.alias("p"))
    n_docs, n_tokens = [float(n) for n in table.n_docs], [float(n) for n in table.n_tokens]
    added, change, step = None, 1.0, 0
    while change > SETTLED:
        if step:
            added = write_table(
                vectors.join(docs.select("doc_path", "p").hint("merge"), "doc_path").groupBy("term").agg(
                    F.array(*[F.sum(F.col("tf") * F.col("p")[i]) for i in k]).alias("added")
                ),
                f"{path}/added-{step}",
            )
            counts = terms.join(added.hint("merge"), "term").select(
                "term", "total", F.zip_with(base, "added", lambda a, b: a + b).alias("n")
            )
            sums = docs.agg(
                *[F.coalesce(F.sum(F.col("p")[i]), F.lit(0.0)).alias(f"docs{i}") for i in k],
                *[F.coalesce(F.sum(F.col("p")[i] * F.col("n_tokens")), F.lit(0.0)).alias(f"tokens{i}") for i in k],
            ).first()
            n_docs = [table.n_docs[i] + sums[f"docs{i}"] for i in k]
            n_tokens = [table.n_tokens[i] + sums[f"tokens{i}"] for i in k]
        new = _probabilities(
            docs.select("doc_path", "n_tokens", "p"), vectors, counts, n_occurrences,
            [math.log(n) for n in n_docs], [math.log(n + vocab_size) for n in n_tokens],
        )
        docs = write_table(new, f"{path}/probabilities-{step}")
        # The first probabilities come from the labelled documents alone and always go into the counts once.
        change = (docs.agg(F.max("change")).first()[0] or 0.0) if step else 1.0
        step += 1

    totals = [(c, n_docs[i], n_tokens[i], vocab_size) for i, c in enumerate(table.labels)]
    write_table(
        spark.createDataFrame(totals, "label string, n_docs double, n_tokens double, vocab_size long"), f"{path}/class_totals"
    )
    labels = F.array(*[F.lit(c) for c in table.labels])
    shares = added.select("term", F.explode(F.arrays_zip(labels.alias("label"), F.col("added").alias("n"))).alias("c"))
    both = table.class_terms.select("label", "term", F.col("n").cast("double").alias("n")).unionByName(
        shares.select("c.label", "term", "c.n")
    )
    counted = both.groupBy("label", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    return write_table(counted, f"{path}/class_terms")
