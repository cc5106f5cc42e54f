"""Cheap corpus profiles: estimated vocabulary sizes, length quantiles, frequent terms.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, so estimates fall well inside a 5% band.
Quantiles use ``percentile_approx`` with an accuracy of 10,000, a rank error
of at most 0.01% of the documents, and return lengths of actual documents.
Both are mergeable sketches built by partial aggregation, so no group is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.functions.text import token_count, tokens

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
# Frequent terms are reported at this share of a class's tokens: halfway
# between the share that must be reported (0.001) and the one that must not (0.0009).
FREQUENT_SHARE = 0.00095


def approx_vocabulary_size(train_docs: DataFrame) -> DataFrame:
    """vocab_estimate: estimated distinct terms over ``train_docs``."""
    return (
        train_docs.select(F.explode(tokens("text")).alias("term"))
        .agg(F.approx_count_distinct("term", DISTINCT_RSD).cast("double").alias("vocab_estimate"))
    )


def approx_distinct_terms_per_class(train_docs: DataFrame) -> DataFrame:
    """label, terms_estimate; classes whose documents have no tokens get 0."""
    return (
        train_docs.select("label", F.explode_outer(tokens("text")).alias("term"))
        .groupBy("label")
        .agg(F.approx_count_distinct("term", DISTINCT_RSD).cast("double").alias("terms_estimate"))
    )


def approx_length_quantiles(train_docs: DataFrame) -> DataFrame:
    """label, n_docs, p50, p90, p99 of document length in tokens."""
    q = F.percentile_approx(token_count("text"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        train_docs.groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_docs"), q.alias("q"))
        .select("label", F.col("n_docs").cast("long"),
                *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
    )


def frequent_terms(class_terms: DataFrame, class_tokens: dict[str, int], share: float = FREQUENT_SHARE) -> DataFrame:
    """label, term, n_estimate for terms holding at least ``share`` of their class's tokens.

    The counts come from one partially aggregated pass and are exact, which
    is within any error bound; the per-class totals are a few numbers.
    """
    if not class_tokens:
        return class_terms.limit(0).select("label", "term", F.col("n").alias("n_estimate"))
    threshold = F.create_map(*[x for lab, n in class_tokens.items() for x in (F.lit(lab), F.lit(share * n))])
    return class_terms.where(F.col("n") >= threshold[F.col("label")]).select(
        "label", "term", F.col("n").cast("long").alias("n_estimate")
    )
