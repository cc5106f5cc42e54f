"""K-fold cross-validation of the two-class model in one training pass.

Documents are put in folds by their rank in ascending byte order of path:
the document at 0-based position ``i`` is in fold ``i mod k``.  The rank is
computed without a single-partition window (see :mod:`doclabel.operators.ranking`).

Term counts are collected once per (term, fold, class).  For fold ``f`` the
training count of a term is its total minus its count in fold ``f``, so all
folds are trained and scored by one aggregation and one join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.functions.ratios import quality_columns
from doclabel.operators.documents import by_document, document_tokens
from doclabel.operators.model import TIE_TOLERANCE
from doclabel.operators.ranking import positions
from doclabel.operators.term_join import join_terms

def assign_folds(docs: DataFrame, k: int, path: str, partitions: int) -> DataFrame:
    """doc_path and fold of every document; the ranking is written to ``path``."""
    ranked = positions(docs.select("doc_path"), [], ["doc_path"], path, partitions)
    return ranked.select("doc_path", (F.col("_pos") % k).cast("int").alias("fold"))


def _fold_cols(prefix: str, k: int) -> list[str]:
    return [f"{prefix}{f}" for f in range(k)]


def cross_validate(docs: DataFrame, folds: DataFrame, positive: str, negative: str, k: int) -> DataFrame:
    """Per fold: tp, fp, tn, fn and quality figures; NULL where training lacks a class."""
    spark = docs.sparkSession
    data = by_document(docs.join(folds, "doc_path"))
    fold, lab = F.col("fold"), F.col("label")
    toks = document_tokens(data, ["fold", "label"])
    per_term = toks.groupBy("term").agg(
        *[F.count_if((fold == f) & (lab == positive)).alias(f"p{f}") for f in range(k)],
        *[F.count_if((fold == f) & (lab == negative)).alias(f"n{f}") for f in range(k)],
    )
    tot_p = sum((F.col(c) for c in _fold_cols("p", k)), F.lit(0))
    tot_n = sum((F.col(c) for c in _fold_cols("n", k)), F.lit(0))
    per_term = per_term.select(
        "term",
        F.array(*[tot_p - F.col(f"p{f}") for f in range(k)]).alias("_tp"),
        F.array(*[tot_n - F.col(f"n{f}") for f in range(k)]).alias("_tn"),
        (tot_p + tot_n).alias("n_all"),
    )
    stats = per_term.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("n_all").alias("total"),
        *[F.count_if(F.col("_tp")[f] + F.col("_tn")[f] > 0).alias(f"v{f}") for f in range(k)],
        *[F.sum(F.col("_tp")[f]).alias(f"np{f}") for f in range(k)],
        *[F.sum(F.col("_tn")[f]).alias(f"nn{f}") for f in range(k)],
    ).first()
    counts = {(r["fold"], r["label"]): r["n"] for r in
              data.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total_docs = {c: sum(n for (f, lab), n in counts.items() if lab == c) for c in (positive, negative)}

    prior, offset, valid = [], [], []
    for f in range(k):
        d_pos = total_docs[positive] - counts.get((f, positive), 0)
        d_neg = total_docs[negative] - counts.get((f, negative), 0)
        v = stats[f"v{f}"] or 0
        ok = d_pos > 0 and d_neg > 0 and v > 0
        valid.append(ok)
        prior.append(math.log(d_pos / d_neg) if ok else 0.0)
        offset.append(math.log((stats[f"np{f}"] or 0) + v) - math.log((stats[f"nn{f}"] or 0) + v) if ok else 0.0)

    dt = document_tokens(data, ["doc_path", "fold", "label"]).groupBy("doc_path", "fold", "label", "term").agg(
        F.count(F.lit(1)).alias("tf")
    )
    joined = join_terms(dt, per_term, model_rows=stats["rows"], freq_col="n_all",
                        total_freq=stats["total"] or 0)
    fi = F.col("fold") + 1
    w = F.log1p(F.element_at("_tp", fi)) - F.log1p(F.element_at("_tn", fi))
    rows = joined.select("doc_path", "fold", "label", F.col("tf").alias("n_tokens"),
                         (F.col("tf") * F.coalesce(w, F.lit(0.0))).alias("s"))
    zeros = data.select("doc_path", "fold", "label", F.lit(0).cast("long").alias("n_tokens"),
                        F.lit(0.0).alias("s"))
    parts = rows.unionByName(zeros).groupBy("doc_path", "fold", "label").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("s").alias("s")
    )
    lit_prior = F.array(*[F.lit(x) for x in prior])
    lit_offset = F.array(*[F.lit(x) for x in offset])
    log_odds = F.element_at(lit_prior, fi) + F.col("s") - F.col("n_tokens") * F.element_at(lit_offset, fi)
    pred = F.when(log_odds >= -TIE_TOLERANCE, F.lit(positive)).otherwise(F.lit(negative))
    scored = parts.select("fold", "label", pred.alias("predicted"))
    p = F.col("predicted")
    per_fold = scored.groupBy("fold").agg(
        F.count_if((lab == positive) & (p == positive)).alias("tp"),
        F.count_if((lab == negative) & (p == positive)).alias("fp"),
        F.count_if((lab == negative) & (p == negative)).alias("tn"),
        F.count_if((lab == positive) & (p == negative)).alias("fn"),
    )
    ref = spark.createDataFrame([(f, valid[f]) for f in range(k)], "fold int, _ok boolean")
    out = ref.join(per_fold, "fold", "left").select(
        "fold",
        *[F.when(F.col("_ok"), F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
          for c in ("tp", "fp", "tn", "fn")],
    )
    return out.select("fold", "tp", "fp", "tn", "fn", *quality_columns())
