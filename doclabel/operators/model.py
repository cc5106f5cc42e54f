"""The two-class add-one smoothed multinomial word-count model.

For class ``c`` let ``D_c`` be its training documents, ``n_c(w)`` the count of
term ``w`` in them and ``N_c`` its mass (token total by default, line total in
compatibility mode).  ``V`` is the number of distinct training terms of both
classes.  A document with term counts ``tf(w)`` and ``L`` tokens scores

    log_odds = ln(D_pos / D_neg)
             + sum_w tf(w) * (ln(n_pos(w) + 1) - ln(n_neg(w) + 1))
             - L * (ln(N_pos + V) - ln(N_neg + V))

and is put in the positive class when ``log_odds >= 0`` (within 1e-9, a tie).
Terms never seen in training keep their occurrences and still count.  The
optional mask treats ``n_pos(w)`` as 0 for terms the negative class lacks.

The model is stored as ``class_terms(label, term, n)``, the same counts side
by side as ``term_table(term, n_pos, n_neg)`` (the form scoring joins), and
``class_stats(label, class_order, n_docs, n_tokens, n_lines, n_terms,
vocab_size)``.  Only the few numbers of ``class_stats`` reach the Spark driver; they
become literals in the scoring expressions.  Term counts stay distributed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclabel.operators.counts import class_doc_counts, pair_term_table
from doclabel.operators.documents import by_document, doc_terms, document_tokens
from doclabel.operators.term_join import join_terms

TIE_TOLERANCE = 1e-9
MASS_MODES = ("tokens", "lines")

CLASS_STATS_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType(), False),
        T.StructField("class_order", T.IntegerType(), False),
        T.StructField("n_docs", T.LongType(), False),
        T.StructField("n_tokens", T.LongType(), False),
        T.StructField("n_lines", T.LongType(), False),
        T.StructField("n_terms", T.LongType(), False),
        T.StructField("vocab_size", T.LongType(), False),
    ]
)


class EmptyClassError(ValueError):
    """A class has no training documents, or the vocabulary is empty."""


@dataclass(frozen=True)
class ClassStats:
    label: str
    n_docs: int
    n_tokens: int
    n_lines: int
    n_terms: int

    def mass(self, mode: str) -> int:
        if mode not in MASS_MODES:
            raise ValueError(f"mass must be one of {MASS_MODES}, got {mode!r}")
        return self.n_tokens if mode == "tokens" else self.n_lines


@dataclass
class BinaryModel:
    """A fitted two-class model: distributed term counts plus class numbers."""

    pos: ClassStats
    neg: ClassStats
    vocab_size: int
    class_terms: DataFrame
    pair_terms: DataFrame | None = None

    @property
    def positive(self) -> str:
        return self.pos.label

    @property
    def negative(self) -> str:
        return self.neg.label

    def validate(self) -> BinaryModel:
        for c in (self.pos, self.neg):
            if c.n_docs <= 0:
                raise EmptyClassError(f"class {c.label!r} has no training documents")
        if self.vocab_size <= 0:
            raise EmptyClassError("the vocabulary of the two classes is empty")
        return self

    def log_prior(self) -> float:
        return math.log(self.pos.n_docs / self.neg.n_docs)

    def mass_offset(self, mode: str = "tokens") -> float:
        """ln(N_pos + V) - ln(N_neg + V): what every token costs the positive class."""
        v = self.vocab_size
        return math.log(self.pos.mass(mode) + v) - math.log(self.neg.mass(mode) + v)

    def term_table(self) -> DataFrame:
        """term, n_pos, n_neg (0 when absent) over the vocabulary."""
        if self.pair_terms is not None:
            return self.pair_terms
        return pair_term_table(self.class_terms, self.positive, self.negative)

    def stats_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (c.label, i, c.n_docs, c.n_tokens, c.n_lines, c.n_terms, self.vocab_size)
            for i, c in enumerate((self.pos, self.neg))
        ]
        return spark.createDataFrame(rows, CLASS_STATS_SCHEMA)


def _collect_class_numbers(train_docs: DataFrame, positive: str, negative: str) -> dict[str, dict]:
    rows = class_doc_counts(train_docs.where(F.col("label").isin(positive, negative))).collect()
    found = {r["label"]: r.asDict() for r in rows}
    zero = {"n_docs": 0, "n_empty": 0, "n_lines": 0}
    return {lab: found.get(lab, dict(zero, label=lab)) for lab in (positive, negative)}


def fit(train_docs: DataFrame, positive: str, negative: str, model_dir: str) -> BinaryModel:
    """Train on ``train_docs`` (label, text) and write the model to ``model_dir``.

    Fails before writing anything when a class has no training document or
    neither class has a token.  The text is tokenized once, for the term
    counts; document and line totals come from a cheap pass without
    tokenizing, and token totals from the written counts.
    """
    if positive == negative:
        raise ValueError("positive and negative must be different classes")
    docs = train_docs.where(F.col("label").isin(positive, negative))
    numbers = _collect_class_numbers(docs, positive, negative)
    for lab in (positive, negative):
        if numbers[lab]["n_docs"] == 0:
            raise EmptyClassError(f"class {lab!r} has no training documents")
    if all(numbers[lab]["n_empty"] == numbers[lab]["n_docs"] for lab in (positive, negative)):
        raise EmptyClassError("neither class has a token")

    lab = F.col("label")
    counts = document_tokens(docs, ["label"]).groupBy("term").agg(
        F.count_if(lab == positive).alias("n_pos"), F.count_if(lab == negative).alias("n_neg")
    )
    totals = [(lab, numbers[lab]["n_docs"], numbers[lab]["n_lines"]) for lab in (positive, negative)]
    return write_model(counts, totals, model_dir)


def write_model(pair_counts: DataFrame, totals: list[tuple[str, int, int]], model_dir: str) -> BinaryModel:
    """Write a model to ``model_dir`` from its counts (term, n_pos, n_neg; one row per term).

    ``totals`` holds (label, documents, lines) of the positive and the negative class.
    The term statistics are observed while the table is written: no second pass.
    """
    spark = pair_counts.sparkSession
    (positive, *_), (negative, *_) = totals
    pair_path, class_terms_path = f"{model_dir}/term_table", f"{model_dir}/class_terms"
    observed = Observation("term_statistics")
    (
        pair_counts.observe(
            observed,
            F.count_if(F.col("n_pos") > 0).alias("pos_terms"),
            F.count_if(F.col("n_neg") > 0).alias("neg_terms"),
            F.coalesce(F.sum("n_pos"), F.lit(0)).alias("pos_tokens"),
            F.coalesce(F.sum("n_neg"), F.lit(0)).alias("neg_tokens"),
            F.count(F.lit(1)).alias("vocab_size"),
        )
        .write.mode("errorifexists").parquet(pair_path)
    )
    terms = observed.get
    pair_terms = spark.read.parquet(pair_path)
    long_form(pair_terms, positive, negative).write.mode("errorifexists").parquet(class_terms_path)
    pos, neg = (
        ClassStats(label, n_docs, terms[f"{side}_tokens"], n_lines, terms[f"{side}_terms"])
        for (label, n_docs, n_lines), side in zip(totals, ("pos", "neg"))
    )
    model = BinaryModel(pos, neg, terms["vocab_size"], spark.read.parquet(class_terms_path), pair_terms).validate()
    model.stats_frame(spark).write.mode("errorifexists").parquet(f"{model_dir}/class_stats")
    return model


def write_counted(docs: DataFrame, model_dir: str) -> None:
    """Save the paths of the documents whose terms the model in ``model_dir`` holds."""
    docs.select("doc_path").distinct().write.mode("errorifexists").parquet(f"{model_dir}/counted")


def continue_model(model: BinaryModel, docs: DataFrame, counted: DataFrame | None, model_dir: str) -> BinaryModel:
    """Add training documents (doc_path, label, text) to a model and write the result to ``model_dir``.

    The terms of the model's own documents are not counted again.  Documents whose path is
    in ``counted`` add nothing, so the same documents can come any number of times; a changed text
    under a known path counts only once the model is trained anew.  Documents of other
    classes add nothing.  A model without line totals gets none.
    """
    positive, negative = model.positive, model.negative
    docs = docs.where(F.col("label").isin(positive, negative))
    if counted is not None:
        docs = docs.join(counted.select("doc_path"), "doc_path", "left_anti")
    numbers = _collect_class_numbers(docs, positive, negative)
    lab = F.col("label")
    added = document_tokens(docs, ["label"]).groupBy("term").agg(
        F.count_if(lab == positive).alias("n_pos"), F.count_if(lab == negative).alias("n_neg")
    )
    counts = model.term_table().select("term", "n_pos", "n_neg").unionByName(added)
    counts = counts.groupBy("term").agg(F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"))
    totals = [
        (c.label, c.n_docs + numbers[c.label]["n_docs"], c.n_lines + numbers[c.label]["n_lines"] if c.n_lines else 0)
        for c in (model.pos, model.neg)
    ]
    known = docs.select("doc_path")
    write_counted(known if counted is None else known.unionByName(counted.select("doc_path")), model_dir)
    return write_model(counts, totals, model_dir)


def long_form(pair_terms: DataFrame, positive: str, negative: str) -> DataFrame:
    """label, term, n from the side-by-side table, one row per class that holds the term."""
    return pair_terms.select(
        "term",
        F.explode(F.array(
            F.struct(F.lit(positive).alias("label"), F.col("n_pos").alias("n")),
            F.struct(F.lit(negative).alias("label"), F.col("n_neg").alias("n")),
        )).alias("c"),
    ).where(F.col("c.n") > 0).select("c.label", "term", F.col("c.n").cast("long").alias("n"))


def load_model(spark: SparkSession, model_dir: str) -> BinaryModel:
    """Read a model written by :func:`fit`; the class order comes from the table."""
    stats = spark.read.parquet(f"{model_dir}/class_stats").orderBy("class_order").collect()
    if len(stats) != 2:
        raise ValueError(f"{model_dir} does not hold a two-class model")
    cs = [ClassStats(r["label"], r["n_docs"], r["n_tokens"], r["n_lines"], r["n_terms"]) for r in stats]
    return BinaryModel(cs[0], cs[1], stats[0]["vocab_size"],
                       spark.read.parquet(f"{model_dir}/class_terms"),
                       spark.read.parquet(f"{model_dir}/term_table")).validate()


def term_weights(model: BinaryModel) -> DataFrame:
    """Per vocabulary term: n_pos, n_neg, n_all and its log-ratio weights.

    ``w`` is ln(n_pos + 1) - ln(n_neg + 1); ``w_masked`` uses 0 for n_pos
    where n_neg is 0.
    """
    t = model.term_table()
    masked_pos = F.when(F.col("n_neg") > 0, F.col("n_pos")).otherwise(F.lit(0))
    return t.select(
        "term",
        "n_pos",
        "n_neg",
        (F.col("n_pos") + F.col("n_neg")).alias("n_all"),
        (F.log1p("n_pos") - F.log1p("n_neg")).alias("w"),
        (F.log1p(masked_pos) - F.log1p("n_neg")).alias("w_masked"),
    )


def joined_terms(model: BinaryModel, docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Document term vectors joined to the model weights (NULL when unseen).

    ``terms`` (doc_path, label, term, tf) are used when given; otherwise the
    vectors are counted from the ``text`` of ``docs``.
    """
    return join_terms(
        doc_terms(docs) if terms is None else terms,
        term_weights(model),
        model_rows=model.vocab_size,
        freq_col="n_all",
        total_freq=model.pos.n_tokens + model.neg.n_tokens,
    )


def score_parts(model: BinaryModel, docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Per document: n_tokens, s (sum of tf*w) and s_masked.

    Every row of ``docs`` (doc_path, label) appears once, including documents
    without tokens, which come from a union with zero rows rather than a join.
    Without precomputed vectors the documents are co-located by path first;
    with a broadcast model both sides of the union then stay partitioned by
    path, so the final sum needs no shuffle.
    """
    if terms is None:
        docs = by_document(docs)
    rows = joined_terms(model, docs, terms).select(
        "doc_path",
        "label",
        F.col("tf").alias("n_tokens"),
        (F.col("tf") * F.coalesce(F.col("w"), F.lit(0.0))).alias("s"),
        (F.col("tf") * F.coalesce(F.col("w_masked"), F.lit(0.0))).alias("s_masked"),
    )
    zeros = docs.select(
        "doc_path",
        "label",
        F.lit(0).cast("long").alias("n_tokens"),
        F.lit(0.0).alias("s"),
        F.lit(0.0).alias("s_masked"),
    )
    return (
        rows.unionByName(zeros)
        .groupBy("doc_path", "label")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("s").alias("s"), F.sum("s_masked").alias("s_masked"))
    )


def log_odds_expr(model: BinaryModel, mass: str = "tokens", mask_positive_only: bool = False):
    """log_odds from the columns of :func:`score_parts`."""
    s = F.col("s_masked") if mask_positive_only else F.col("s")
    return F.lit(model.log_prior()) + s - F.col("n_tokens") * F.lit(model.mass_offset(mass))


def predicted_expr(model: BinaryModel, log_odds):
    """Positive when log_odds is at least 0, counting |log_odds| <= 1e-9 as a tie."""
    return F.when(log_odds >= -TIE_TOLERANCE, F.lit(model.positive)).otherwise(F.lit(model.negative))


def score(
    model: BinaryModel,
    docs: DataFrame,
    mass: str = "tokens",
    mask_positive_only: bool = False,
    terms: DataFrame | None = None,
) -> DataFrame:
    """doc_path, label, log_odds, predicted for every row of ``docs``."""
    lo = log_odds_expr(model, mass, mask_positive_only)
    return score_parts(model, docs, terms).select(
        "doc_path", "label", lo.alias("log_odds"), predicted_expr(model, lo).alias("predicted")
    )


def term_evidence(model: BinaryModel, docs: DataFrame) -> DataFrame:
    """Each distinct term's signed contribution to each document's log_odds."""
    c = model.mass_offset("tokens")
    return joined_terms(model, docs).select(
        "doc_path",
        "term",
        "tf",
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        (F.col("tf") * (F.coalesce(F.col("w"), F.lit(0.0)) - F.lit(c))).alias("evidence"),
    )


def term_likelihoods(model: BinaryModel, mass: str = "tokens") -> DataFrame:
    """label, term, n, log_p = ln((n + 1) / (N_c + V)) for both classes and every term."""
    v = model.vocab_size
    t = model.term_table()
    return t.select(
        "term",
        F.explode(
            F.array(
                F.struct(F.lit(model.positive).alias("label"), F.col("n_pos").alias("n"),
                         F.lit(math.log(model.pos.mass(mass) + v)).alias("log_den")),
                F.struct(F.lit(model.negative).alias("label"), F.col("n_neg").alias("n"),
                         F.lit(math.log(model.neg.mass(mass) + v)).alias("log_den")),
            )
        ).alias("c"),
    ).select(
        "c.label", "term", "c.n", (F.log1p(F.col("c.n")) - F.col("c.log_den")).alias("log_p")
    )
