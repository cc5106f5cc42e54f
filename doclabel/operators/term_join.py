"""Joining document term vectors to a per-term model table.

The model has one row per vocabulary term, so its size grows with the corpus.
It is broadcast only when its exact row count and its measured bytes are under
their limits, as few terms can be long and a row can hold many classes.
Above a limit the join shuffles both sides on the term.  Term frequencies
are Zipf-like, so a few terms occur in almost every document; those are
spread over several tasks by salting: document-side rows of frequent terms get
a salt derived from the document path, and the model rows of those terms
(bounded in number, see below) are copied once per salt value.  Adaptive
execution's skew-join split covers any remaining hot term, such as a term that
is frequent in the scored documents but rare in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest model, in rows, that is shipped whole to every executor; a session
# can lower or raise it with the setting below.
BROADCAST_MAX_TERMS = 2_000_000
BROADCAST_SETTING = "doclabel.broadcast.maxTerms"
BROADCAST_MAX_BYTES = 256 << 20
BYTES_SETTING = "doclabel.broadcast.maxBytes"
# At most this many terms are treated as hot, which bounds the salted copies.
HOT_TERMS_MAX = 4_096
# Number of tasks a hot term's document rows are spread over.
HOT_TERM_SALTS = 32


def table_bytes(model_terms: DataFrame) -> int:
    """Bytes that the rows of a term table take in memory: its terms, and 8 for each number."""
    numbers = [F.size(c) if t.startswith("array") else F.lit(1) for c, t in model_terms.dtypes if c != "term"]
    row = F.octet_length("term") + F.lit(8) * sum(numbers, F.lit(2))
    return model_terms.agg(F.sum(row.cast("long")).alias("bytes")).first()["bytes"] or 0


def join_terms(
    doc_terms: DataFrame,
    model_terms: DataFrame,
    model_rows: int,
    freq_col: str,
    total_freq: int,
    how: str = "left",
    broadcast_max_terms: int | None = None,
) -> DataFrame:
    """Join ``doc_terms`` to ``model_terms`` on ``term``.

    ``model_rows`` is the exact row count of ``model_terms`` and
    ``total_freq`` the sum of its ``freq_col``; at most
    ``total_freq / threshold`` terms can reach the hot threshold, which keeps
    the salted copies under ``HOT_TERMS_MAX * HOT_TERM_SALTS`` rows.
    """
    if broadcast_max_terms is None:
        setting = doc_terms.sparkSession.conf.get(BROADCAST_SETTING, None)
        broadcast_max_terms = int(setting) if setting else BROADCAST_MAX_TERMS
    max_bytes = int(doc_terms.sparkSession.conf.get(BYTES_SETTING, None) or BROADCAST_MAX_BYTES)
    if model_rows <= broadcast_max_terms and table_bytes(model_terms) <= max_bytes:
        return doc_terms.join(F.broadcast(model_terms), "term", how)

    return join_salted(salted(doc_terms, model_terms, freq_col, total_freq), model_terms, freq_col, total_freq, how)


def _is_hot(freq_col: str, total_freq: int) -> Column:
    return F.col(freq_col) >= max(1, -(-int(total_freq) // HOT_TERMS_MAX))


def salted(doc_terms: DataFrame, model_terms: DataFrame, freq_col: str, total_freq: int) -> DataFrame:
    """``doc_terms`` with ``_salt``, which spreads the rows of frequent terms over several tasks."""
    hot_terms = model_terms.where(_is_hot(freq_col, total_freq)).select("term", F.lit(True).alias("_hot"))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64("doc_path"), F.lit(HOT_TERM_SALTS))).otherwise(F.lit(0).cast("long"))
    return doc_terms.join(F.broadcast(hot_terms), "term", "left").withColumn("_salt", salt).drop("_hot")


def join_salted(salted_docs: DataFrame, model_terms: DataFrame, freq_col: str, total_freq: int,
                how: str = "left") -> DataFrame:
    """Join rows of :func:`salted` to ``model_terms`` on ``term``, copying the model rows of frequent terms."""
    salts = F.sequence(F.lit(0).cast("long"), F.lit(HOT_TERM_SALTS - 1).cast("long"))
    copies = F.when(_is_hot(freq_col, total_freq), salts).otherwise(F.array(F.lit(0).cast("long")))
    salted_model = model_terms.withColumn("_salt", F.explode(copies))
    return salted_docs.join(salted_model, ["term", "_salt"], how).drop("_salt")
