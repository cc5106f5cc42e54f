"""The legacy scorer's arithmetic: a running 32-bit float product of term ratios.

The legacy scorer starts from the float ratio of training file counts and,
for every line of a document's vector file in file order, multiplies by

    pow(p_pos, tf) / pow(p_neg, tf)      with p_c = float(n_c + 1) / (V + M_c)

computed in double and narrowed back to float after each step.  ``M_c`` is the
stored class total (a line count) and a term missing from the negative class
also has its positive count zeroed.  The product can overflow to infinity,
underflow to zero, or become NaN (0/0 or inf/inf); a document is positive when
the product is at least 1, so NaN is negative (Spark orders NaN above every
number, so NaN is tested for explicitly).

Float division is reproduced exactly: both operands are exact floats, and a
double quotient rounded to float equals the float quotient.  ``pow`` is the
JVM's strict version.  The fold needs the lines of one document in order, so
each document's lines are gathered into one array; a document vector has at
most one line per distinct term of that document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_float(c: F.Column) -> F.Column:
    return c.cast("float")


def ieee_divide(num: F.Column, den: F.Column) -> F.Column:
    """``num / den`` for non-negative doubles with IEEE results for a zero divisor.

    ANSI mode raises on division by zero; the legacy arithmetic instead gets
    infinity for x / 0 and NaN for 0 / 0.
    """
    return (
        F.when(den != 0, num / den)
        .when(num > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("nan")))
    )


def float_product_scores(
    lines: DataFrame,
    pair_terms: DataFrame,
    docs: DataFrame,
    positive: str,
    negative: str,
    prior_counts: tuple[int, int],
    masses: tuple[int, int],
    vocab_size: int,
) -> DataFrame:
    """doc_path, label, odds (the float product) and predicted for every document.

    ``lines`` holds doc_path, file_path, line_no, term and tf of valid vector
    lines (repeated lines included, as the legacy scorer multiplies each);
    ``pair_terms`` holds term, n_pos, n_neg; ``docs`` holds doc_path, label.
    """
    d_pos, d_neg = prior_counts
    prior = _as_float(F.lit(float(d_pos)).cast("float").cast("double")
                      / F.lit(float(d_neg)).cast("float").cast("double"))
    den_pos = F.lit(vocab_size + masses[0]).cast("float").cast("double")
    den_neg = F.lit(vocab_size + masses[1]).cast("float").cast("double")
    seen_neg = F.coalesce(F.col("n_neg"), F.lit(0)) > 0
    first = F.when(seen_neg, F.coalesce(F.col("n_pos"), F.lit(0))).otherwise(F.lit(0))
    second = F.coalesce(F.col("n_neg"), F.lit(0))
    p_pos = _as_float(_as_float(first + 1).cast("double") / den_pos).cast("double")
    p_neg = _as_float(_as_float(second + 1).cast("double") / den_neg).cast("double")
    tf = F.col("tf").cast("double")
    factor = ieee_divide(F.pow(p_pos, tf), F.pow(p_neg, tf))
    steps = (
        lines.join(pair_terms, "term", "left")
        .select("doc_path", F.struct("file_path", "line_no", factor.alias("f")).alias("step"))
        .groupBy("doc_path")
        .agg(F.array_sort(F.collect_list("step")).alias("steps"))
    )
    product = F.aggregate(
        F.col("steps"),
        prior,
        lambda acc, s: (acc.cast("double") * s["f"]).cast("float"),
    )
    odds = F.coalesce(product, prior)
    return (
        docs.join(steps, "doc_path", "left")
        .select(
            "doc_path",
            "label",
            odds.cast("double").alias("odds"),
            F.when(~F.isnan(odds) & (odds >= F.lit(1.0).cast("float")), F.lit(positive))
            .otherwise(F.lit(negative)).alias("predicted"),
        )
    )
