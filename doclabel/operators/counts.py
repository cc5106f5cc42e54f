"""Class-level counts: term counts, vocabulary, masses and document counts.

Every count is a hash aggregation with map-side partial aggregation, so Zipf
terms such as the most common word are summed inside each input partition and
shuffle at most one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.functions.text import has_tokens, line_count, token_count
from doclabel.operators.documents import document_tokens


def class_term_counts(train_docs: DataFrame) -> DataFrame:
    """One row per (label, term) seen in ``train_docs`` with its count ``n``."""
    return (
        document_tokens(train_docs, ["label"])
        .groupBy("label", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def vocabulary(class_terms: DataFrame) -> DataFrame:
    """Term counts summed over the classes present in ``class_terms``."""
    return class_terms.groupBy("term").agg(F.sum("n").alias("n"))


def class_doc_stats(train_docs: DataFrame) -> DataFrame:
    """Per label: documents, documents without tokens, tokens and lines.

    One pass over the text with no explode; every document counts, including
    empty ones and exact copies under other paths.
    """
    n_tok = token_count("text")
    return train_docs.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(n_tok == 0).alias("n_empty"),
        F.sum(n_tok).cast("long").alias("n_tokens"),
        F.sum(line_count("text")).cast("long").alias("n_lines"),
    )


def class_doc_counts(train_docs: DataFrame) -> DataFrame:
    """Per label: documents, documents without tokens and lines, without tokenizing.

    Emptiness is a regular-expression find for one token character, and
    lines are counted from terminator occurrences, so this pass is cheap.
    """
    return train_docs.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(~has_tokens("text")).alias("n_empty"),
        F.sum(line_count("text")).cast("long").alias("n_lines"),
    )


def pair_term_table(class_terms: DataFrame, positive: str, negative: str) -> DataFrame:
    """The two-class model side by side: term, n_pos, n_neg (0 when absent)."""
    lab = F.col("label")
    return (
        class_terms.where(lab.isin(positive, negative))
        .groupBy("term")
        .agg(
            F.coalesce(F.sum(F.when(lab == positive, F.col("n"))), F.lit(0)).cast("long").alias("n_pos"),
            F.coalesce(F.sum(F.when(lab == negative, F.col("n"))), F.lit(0)).cast("long").alias("n_neg"),
        )
    )


def overlap_counts(pair_terms: DataFrame) -> DataFrame:
    """Distinct terms only in the positive class, only in the negative, in both."""
    pos, neg = F.col("n_pos") > 0, F.col("n_neg") > 0
    return pair_terms.agg(
        F.count_if(pos & ~neg).alias("n_pos_only"),
        F.count_if(neg & ~pos).alias("n_neg_only"),
        F.count_if(pos & neg).alias("n_both"),
        F.count(F.lit(1)).alias("vocab_size"),
    )
