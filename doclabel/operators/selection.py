"""Quality of the two-class model when it keeps only its most informative terms.

A term is as informative as its presence in a document tells about the document's
class (mutual information).  Terms are ranked once and fall into one band between
each two vocabulary sizes, so that running totals over a document's bands
give its scores at every size.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.operators.documents import doc_terms
from doclabel.operators.evaluation import with_quality
from doclabel.operators.model import TIE_TOLERANCE, EmptyClassError
from doclabel.operators.ranking import positions
from doclabel.operators.term_join import join_terms

# Information closer than this counts as equal.
DECIMALS = 12


def mutual_information(n_pos: Column, n_neg: Column, docs_pos: int, docs_neg: int) -> Column:
    """Mutual information, in nats, of class and presence of a term found in so many documents of each class."""
    total, found = docs_pos + docs_neg, n_pos + n_neg
    cells = [
        (n_pos, found, docs_pos), (n_neg, found, docs_neg),
        (docs_pos - n_pos, total - found, docs_pos), (docs_neg - n_neg, total - found, docs_neg),
    ]
    parts = [F.when(n > 0, n / total * F.log(n * F.lit(float(total)) / (row * F.lit(float(column))))).otherwise(0.0)
             for n, row, column in cells]
    # Adding zero turns a negative zero into a plain one.
    return F.round(sum(parts[1:], parts[0]), DECIMALS) + F.lit(0.0)


def vocabulary_sizes(n_terms: int) -> list[int]:
    """The powers of ten from 10 that are below ``n_terms``, then ``n_terms``."""
    return [10 ** e for e in range(1, len(str(n_terms))) if 10 ** e < n_terms] + [n_terms]


def metrics_by_vocabulary(train: DataFrame, test: DataFrame, positive: str, negative: str, path: str,
                          partitions: int) -> DataFrame:
    """One row for each vocabulary size: n_terms, cutoff and the metrics.

    ``train`` and ``test`` have doc_path, label and text.  The ranked terms are written to ``path``.
    """
    spark, lab = train.sparkSession, F.col("label")
    docs = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    for label in (positive, negative):
        if not docs.get(label):
            raise EmptyClassError(f"class {label!r} has no training documents")
    terms = doc_terms(train).groupBy("term").agg(
        F.coalesce(F.sum(F.when(lab == positive, F.col("tf"))), F.lit(0)).alias("n_pos"),
        F.coalesce(F.sum(F.when(lab == negative, F.col("tf"))), F.lit(0)).alias("n_neg"),
        F.count_if(lab == positive).alias("docs_pos"), F.count_if(lab == negative).alias("docs_neg"),
    )
    information = mutual_information(F.col("docs_pos"), F.col("docs_neg"), docs[positive], docs[negative])
    ranked = positions(
        terms.select("term", "n_pos", "n_neg", (F.lit(0.0) - information).alias("order")), [], ["order", "term"], path, partitions
    )
    n_terms = ranked.count()
    if not n_terms:
        raise EmptyClassError("the vocabulary of the two classes is empty")
    sizes = vocabulary_sizes(n_terms)
    bands = range(len(sizes))
    band = sum([(F.col("_pos") >= s).cast("int") for s in sizes], F.lit(0))
    ranked = ranked.withColumn("band", band)
    rows = ranked.groupBy("band").agg(F.sum("n_pos").alias("pos"), F.sum("n_neg").alias("neg"), F.max("order").alias("last"))
    rows = sorted(rows.collect())
    mass_pos, mass_neg = list(accumulate(r["pos"] for r in rows)), list(accumulate(r["neg"] for r in rows))

    weights = ranked.select(
        "term", "band", (F.log1p("n_pos") - F.log1p("n_neg")).alias("w"), (F.col("n_pos") + F.col("n_neg")).alias("n_all")
    )
    joined = join_terms(doc_terms(test), weights, n_terms, "n_all", mass_pos[-1] + mass_neg[-1])
    # Terms never seen in training belong to every vocabulary size.
    kept = [F.coalesce(F.col("band"), F.lit(0)) <= b for b in bands]
    found = joined.select(
        "doc_path", "label",
        *[F.when(kept[b], F.col("tf")).otherwise(0).alias(f"len{b}") for b in bands],
        *[F.when(kept[b], F.col("tf") * F.coalesce("w", F.lit(0.0))).otherwise(0.0).alias(f"sum{b}") for b in bands],
    )
    empty = test.select(
        "doc_path", "label", *[F.lit(0).cast("long").alias(f"len{b}") for b in bands], *[F.lit(0.0).alias(f"sum{b}") for b in bands]
    )
    scored = found.unionByName(empty).groupBy("doc_path", "label").agg(*[F.sum(f"{c}{b}").alias(f"{c}{b}") for c in ("len", "sum") for b in bands])

    prior = math.log(docs[positive] / docs[negative])
    chosen = [
        F.lit(prior) + F.col(f"sum{b}")
        - F.col(f"len{b}") * F.lit(math.log(mass_pos[b] + s) - math.log(mass_neg[b] + s)) >= -TIE_TOLERANCE
        for b, s in enumerate(sizes)
    ]
    verdicts = scored.select("label", F.posexplode(F.array(*chosen)).alias("band", "chosen"))
    counts = verdicts.groupBy("band").agg(
        F.count_if((lab == positive) & F.col("chosen")).alias("tp"), F.count_if((lab == negative) & F.col("chosen")).alias("fp"),
        F.count_if((lab == negative) & ~F.col("chosen")).alias("tn"), F.count_if((lab == positive) & ~F.col("chosen")).alias("fn"),
    )
    steps = spark.createDataFrame([(b, s, 0.0 - rows[b]["last"]) for b, s in enumerate(sizes)], "band int, n_terms long, cutoff double")
    return with_quality(steps.join(counts, "band", "left").na.fill(0, ["tp", "fp", "tn", "fn"]), ["n_terms", "cutoff"])
