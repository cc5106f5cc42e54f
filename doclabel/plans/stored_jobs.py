"""Jobs over stored model files, stored document vectors and the folder listing.

A stored model gives per-class term counts (``output/<label>/part-*``), class
totals counted in lines (``output/vocabulary/<label>/part-*``) and held-out
document vectors (``output/test/<label>/<doc_file>/part-*``).  Prior counts
come from the listing of the training folders, zero-byte files included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.functions.text import is_hidden_name
from doclabel.operators.counts import pair_term_table
from doclabel.operators.evaluation import evaluate
from doclabel.operators.model import BinaryModel, ClassStats, EmptyClassError, score
from doclabel.plans.common import Run, class_corpus, pair
from doclabel.sources.corpus import test_documents
from doclabel.sources.corpus_table import write_table
from doclabel.sources.stored import (
    RESERVED_FOLDERS,
    accepted_counts,
    accepted_totals,
    accepted_vectors,
    check_model_lines,
    check_vector_lines,
    quarantined,
)
from doclabel.sources.tables import file_listing, model_lines, vector_lines


def checked_store(run: Run, tables_dir: str, model: bool = True, vectors: bool = True) -> DataFrame:
    """Check the stored lines once and write them, accepted and rejected ones together.

    The rejected lines are also written as the table ``quarantine``.
    """
    parts = []
    if model:
        parts.append(check_model_lines(model_lines(run.spark, tables_dir)))
    if vectors:
        parts.append(check_vector_lines(vector_lines(run.spark, tables_dir)))
    checked = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    checked = write_table(checked, run.path("checked_lines"))
    write_table(quarantined(checked), run.path("quarantine"))
    return checked


def read_stored_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed (label, term, n) from stored class count files; bad lines go to the table ``quarantine``."""
    return accepted_counts(checked_store(Run(spark, "read_stored_counts", out_dir), tables_dir, vectors=False))


def read_stored_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed (label, doc_file, term, tf) from stored document vector files; bad lines go to ``quarantine``."""
    return accepted_vectors(checked_store(Run(spark, "read_stored_vectors", out_dir), tables_dir, model=False))


def read_stored_mass(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored class totals (line counts) per label; invalid files go whole to the table ``quarantine``."""
    return accepted_totals(checked_store(Run(spark, "read_stored_mass", out_dir), tables_dir, vectors=False))


def quarantine_count_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored count, vector or total line that fails validation; written as a table."""
    return quarantined(checked_store(Run(spark, "quarantine_count_lines", out_dir), tables_dir))


def listing_entries(listing: DataFrame) -> DataFrame:
    """Listing entries ``input/<split>/<label>/<name>`` with visible names."""
    p = F.split(F.col("doc_path"), "/", -1)
    return (
        listing.where((F.size(p) == 4) & (p[0] == "input") & ~is_hidden_name(p[3]))
        .withColumn("split", p[1])
        .withColumn("label", p[2])
    )


def listing_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per split and class folder as the listing sees them, zero-byte files included."""
    return (
        listing_entries(file_listing(spark, tables_dir))
        .groupBy("split", "label")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_if(F.col("n_bytes") == 0).alias("n_zero_byte"),
        )
    )


def stored_model(spark: SparkSession, tables_dir: str, checked: DataFrame, positive: str, negative: str,
                 need_mass: bool = False) -> BinaryModel:
    """The two-class model of the stored files, with priors from the listing.

    ``n_tokens`` of each class is the sum of its stored counts and ``n_lines``
    its stored total; only a handful of numbers are collected.
    """
    labels = [positive, negative]
    class_terms = accepted_counts(checked).where(F.col("label").isin(*labels))
    terms = pair_term_table(class_terms, positive, negative).agg(
        F.count_if(F.col("n_pos") > 0).alias("pos_terms"),
        F.count_if(F.col("n_neg") > 0).alias("neg_terms"),
        F.coalesce(F.sum("n_pos"), F.lit(0)).alias("pos_tokens"),
        F.coalesce(F.sum("n_neg"), F.lit(0)).alias("neg_tokens"),
        F.count(F.lit(1)).alias("vocab_size"),
    ).first()
    # Prior counts and stored totals: a few numbers, collected together in one job.
    listed = (
        listing_entries(file_listing(spark, tables_dir))
        .where((F.col("split") == "train") & F.col("label").isin(*labels))
        .groupBy("label").agg(F.count(F.lit(1)).alias("value"))
        .select(F.lit("docs").alias("kind"), "label", "value")
    )
    totals = accepted_totals(checked).where(F.col("label").isin(*labels)).select(
        F.lit("mass").alias("kind"), "label", F.col("mass").alias("value"))
    numbers = listed.unionByName(totals).collect()
    docs = {r["label"]: r["value"] for r in numbers if r["kind"] == "docs"}
    mass = {r["label"]: r["value"] for r in numbers if r["kind"] == "mass"}
    if need_mass:
        for lab in labels:
            if lab not in mass:
                raise EmptyClassError(f"class {lab!r} has no valid stored total")
    model = BinaryModel(
        pos=ClassStats(positive, docs.get(positive, 0), terms["pos_tokens"], mass.get(positive, 0),
                       terms["pos_terms"]),
        neg=ClassStats(negative, docs.get(negative, 0), terms["neg_tokens"], mass.get(negative, 0),
                       terms["neg_terms"]),
        vocab_size=terms["vocab_size"],
        class_terms=class_terms,
    )
    return model.validate()


def stored_test_vectors(checked: DataFrame, labels: list[str]) -> tuple[DataFrame, DataFrame]:
    """(documents, term vectors) of stored vector files of ``labels``.

    A document is a vector folder with at least one line; its key is the
    folder path.  Documents whose lines are all invalid keep a row in the
    documents and get the prior.
    """
    lines = checked.where((F.col("kind") == "vector") & F.col("label").isin(*labels))
    key = F.concat_ws("/", F.lit("output/test"), F.col("label"), F.col("doc_file")).alias("doc_path")
    return lines.select(key, "label").distinct(), accepted_vectors(lines).select(key, "label", "term", "tf")


def _evaluate_stored(spark, tables_dir, positive, negative, out_dir, compat: bool, job: str):
    p, n = pair(spark, tables_dir, positive, negative)
    run = Run(spark, job, out_dir)
    checked = checked_store(run, tables_dir)
    model = stored_model(spark, tables_dir, checked, p, n, need_mass=compat)
    docs, terms = stored_test_vectors(checked, [p, n])
    mass = "lines" if compat else "tokens"
    preds = write_table(score(model, docs, mass, compat, terms=terms), run.path("predictions"))
    return write_table(evaluate(preds, p, n).coalesce(1), run.path("metrics"))


def evaluate_stored_model(spark: SparkSession, tables_dir: str, positive: str | None = None,
                          negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Metrics of the stored model on the stored test vectors (textbook scoring)."""
    return _evaluate_stored(spark, tables_dir, positive, negative, out_dir, False,
                            "evaluate_stored_model")


def evaluate_stored_model_compat(spark: SparkSession, tables_dir: str, positive: str | None = None,
                                 negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Metrics of the stored model scored as the legacy scorer did: stored line totals, masking."""
    return _evaluate_stored(spark, tables_dir, positive, negative, out_dir, True,
                            "evaluate_stored_model_compat")


def score_with_stored_model(spark: SparkSession, tables_dir: str, positive: str | None = None,
                            negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score the current corpus's test documents of the pair with the stored model."""
    p, n = pair(spark, tables_dir, positive, negative)
    checked = checked_store(Run(spark, "score_with_stored_model", out_dir), tables_dir, vectors=False)
    model = stored_model(spark, tables_dir, checked, p, n)
    test = test_documents(class_corpus(spark, tables_dir, [p, n]), [p, n])
    return score(model, test)


def stored_model_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per stored class: files, terms, token total, stored total, bad and repeated lines."""
    checked = checked_store(Run(spark, "stored_model_profile", out_dir), tables_dir, vectors=False)
    lines = checked.where((F.col("kind") == "counts") & ~F.col("label").isin(*RESERVED_FOLDERS))
    files = lines.groupBy("label").agg(
        F.count_distinct("file_path").alias("n_files"), F.count("reason").alias("n_bad_lines")
    )
    counts = accepted_counts(checked).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_terms"), F.sum("n").alias("n_tokens")
    )
    repeated = (
        lines.where("term is not null")
        .groupBy("label", "file_path", "line")
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("label")
        .agg(F.sum(F.col("k") - 1).alias("n_repeated_lines"))
    )
    totals = checked.where("kind = 'total' and label != 'TOTAL'")
    labels = lines.select("label").unionByName(totals.select("label")).distinct()
    out = labels
    for t in (files, counts, accepted_totals(checked).select("label", "mass"), repeated):
        out = out.join(t, "label", "left")
    return out.select(
        "label",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.col("mass").cast("long").alias("mass"),
        F.coalesce("n_bad_lines", F.lit(0)).cast("long").alias("n_bad_lines"),
        F.coalesce("n_repeated_lines", F.lit(0)).cast("long").alias("n_repeated_lines"),
    )


def float_product_compat_scoring(spark: SparkSession, tables_dir: str, positive: str | None = None,
                                 negative: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score stored test vectors with the legacy 32-bit running product, overflow and all.

    Priors count every listing entry of the training folders (the legacy
    scorer counted all directory entries), class totals are the stored line
    counts, and lines are applied in file order.  Returns one row per stored
    test document: doc_path, label, odds (the float product) and predicted;
    the metrics row is written beside the predictions.
    """
    from doclabel.operators.float_product import float_product_scores

    p, n = pair(spark, tables_dir, positive, negative)
    run = Run(spark, "float_product_compat_scoring", out_dir)
    checked = checked_store(run, tables_dir)
    model = stored_model(spark, tables_dir, checked, p, n, need_mass=True)
    parts = F.split(F.col("doc_path"), "/", -1)
    listing = file_listing(spark, tables_dir).where(
        (F.size(parts) == 4) & (parts[0] == "input") & (parts[1] == "train") & parts[2].isin(p, n)
    )
    entries = {r["label"]: r["k"] for r in listing.groupBy(parts[2].alias("label"))
               .agg(F.count(F.lit(1)).alias("k")).collect()}
    docs, _ = stored_test_vectors(checked, [p, n])
    valid = checked.where((F.col("kind") == "vector") & F.col("label").isin(p, n) & F.col("term").isNotNull()).select(
        F.concat_ws("/", F.lit("output/test"), "label", "doc_file").alias("doc_path"), "file_path", "line_no", "term",
        F.col("n").alias("tf"),
    )
    scores = float_product_scores(
        valid, model.term_table(), docs, p, n,
        (entries.get(p, 0), entries.get(n, 0)), (model.pos.n_lines, model.neg.n_lines), model.vocab_size,
    )
    preds = write_table(scores, run.path("predictions"))
    write_table(evaluate(preds, p, n).coalesce(1), run.path("metrics"))
    return preds
