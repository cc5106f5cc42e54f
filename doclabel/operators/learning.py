"""Quality of the two-class model when it is trained on growing shares of its documents.

Every training document belongs to one tenth of its class.  A term's counts in each
tenth add up to its counts in the first one, two, ... ten tenths, so one pass over the
training texts gives ten nested models, and one join with the test documents gives
ten scores for each of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.operators.documents import doc_terms, document_tokens
from doclabel.operators.evaluation import with_quality
from doclabel.operators.model import TIE_TOLERANCE, EmptyClassError
from doclabel.operators.term_join import join_terms
from doclabel.sources.corpus_table import write_table

TENTHS = 10


def nested_counts(train: DataFrame, positive: str, negative: str) -> DataFrame:
    """(term, pos, neg): arrays whose entry k - 1 is the count in the first k tenths.

    ``train`` has ``label``, ``text`` and ``tenth`` (from 0).
    """
    def counts(label: str) -> F.Column:
        return F.array(*[F.count_if((F.col("label") == label) & (F.col("tenth") <= k)) for k in range(TENTHS)])

    return document_tokens(train, ["label", "tenth"]).groupBy("term").agg(
        counts(positive).alias("pos"), counts(negative).alias("neg")
    )


def learning_curve(train: DataFrame, test: DataFrame, positive: str, negative: str, path: str) -> DataFrame:
    """One row for each number of tenths: documents, vocabulary size and metrics.

    ``train`` as for :func:`nested_counts`; ``test`` has doc_path, label and text.  The
    counts are written to ``path``.  Metrics are NULL while the vocabulary is empty.
    """
    docs = {(r["label"], r["tenth"]): r["count"] for r in train.groupBy("label", "tenth").count().collect()}
    n_docs = {c: [sum(docs.get((c, t), 0) for t in range(k + 1)) for k in range(TENTHS)] for c in (positive, negative)}
    for label, found in n_docs.items():
        if not found[-1]:
            raise EmptyClassError(f"class {label!r} has no training documents")
    terms = write_table(nested_counts(train, positive, negative), path)
    steps = range(TENTHS)
    totals = terms.agg(
        *[F.coalesce(F.sum(F.col(c)[k]), F.lit(0)).alias(f"{c}{k}") for c in ("pos", "neg") for k in steps],
        *[F.count_if(F.col("pos")[k] + F.col("neg")[k] > 0).alias(f"v{k}") for k in steps],
    ).first()

    weights = terms.select(
        "term",
        (F.col("pos")[TENTHS - 1] + F.col("neg")[TENTHS - 1]).alias("n_all"),
        *[(F.log1p(F.col("pos")[k]) - F.log1p(F.col("neg")[k])).alias(f"w{k}") for k in steps],
    )
    last = TENTHS - 1
    joined = join_terms(doc_terms(test), weights, totals[f"v{last}"], "n_all", totals[f"pos{last}"] + totals[f"neg{last}"])
    sums = [F.coalesce(F.col("tf") * F.col(f"w{k}"), F.lit(0.0)).alias(f"s{k}") for k in steps]
    rows = joined.select("doc_path", "label", F.col("tf").alias("n_tokens"), *sums)
    empty = test.select("doc_path", "label", F.lit(0).cast("long").alias("n_tokens"), *[F.lit(0.0).alias(f"s{k}") for k in steps])
    scored = rows.unionByName(empty).groupBy("doc_path", "label").agg(
        F.sum("n_tokens").alias("n_tokens"), *[F.sum(f"s{k}").alias(f"s{k}") for k in steps]
    )

    is_positive = F.col("label") == positive
    counts, results = [], []
    for k in steps:
        known = totals[f"v{k}"] > 0
        names = ("tp", "fp", "tn", "fn")
        if known:
            prior = math.log(n_docs[positive][k] / n_docs[negative][k])
            per_token = math.log(totals[f"pos{k}"] + totals[f"v{k}"]) - math.log(totals[f"neg{k}"] + totals[f"v{k}"])
            chosen = F.lit(prior) + F.col(f"s{k}") - F.col("n_tokens") * F.lit(per_token) >= -TIE_TOLERANCE
            cases = (is_positive & chosen, ~is_positive & chosen, ~is_positive & ~chosen, is_positive & ~chosen)
            counts += [F.count_if(case).alias(f"{name}{k}") for name, case in zip(names, cases)]
        results.append(F.struct(
            F.lit(k + 1).alias("tenths"),
            F.lit(n_docs[positive][k] + n_docs[negative][k]).cast("long").alias("n_train_docs"),
            F.lit(totals[f"v{k}"]).cast("long").alias("vocab_size"),
            *[(F.col(f"{name}{k}") if known else F.lit(None).cast("long")).alias(name) for name in names],
        ))
    one_row = scored.agg(F.count(F.lit(1)).alias("n"), *counts)
    rows = one_row.select(F.explode(F.array(*results)).alias("r")).select("r.*")
    return with_quality(rows, ["tenths", "n_train_docs", "vocab_size"])
