"""Corpus and read-log quality checks.

Identical texts are found by grouping on a SHA-256 digest of the text plus its
length, so only 40 bytes per document are shuffled instead of the text.  A
group of copies can be very large (one text may hold a third of the corpus);
every aggregation here is partial before the shuffle, so a large group is
reduced per partition and never gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.functions.text import file_name, is_hidden_name
from doclabel.functions.text import has_tokens as text_has_tokens
from doclabel.sources.corpus import newest_reads, version_order

DAY_MICROS = 86_400_000_000


def text_key(text: Column | str = "text") -> Column:
    """A digest of the exact bytes of ``text`` (SHA-256 and length)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.struct(F.sha2(t, 256).alias("sha"), F.octet_length(t).alias("len"))


def has_tokens(text: Column | str = "text") -> Column:
    """True when ``text`` holds at least one token."""
    return text_has_tokens(text)


def duplicate_groups(corpus: DataFrame) -> DataFrame:
    """One row per text shared by two or more documents (documents with tokens)."""
    keyed = corpus.where(has_tokens("text")).select(text_key("text").alias("k"), "doc_path", "label", "split")
    per_folder = keyed.groupBy("k", "label", "split").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_path").alias("first_path")
    )
    return (
        per_folder.groupBy("k")
        .agg(
            F.min("first_path").alias("first_path"),
            F.sum("n").alias("n_docs"),
            F.count_distinct("label").alias("n_labels"),
            F.count_distinct("split").alias("n_splits"),
        )
        .where(F.col("n_docs") >= 2)
        .select("first_path", F.col("n_docs").cast("long"), F.col("n_labels").cast("long"),
                F.col("n_splits").cast("long"))
    )


def split_leakage(corpus: DataFrame) -> DataFrame:
    """Test documents whose exact text is also a training document's text."""
    docs = corpus.where(has_tokens("text")).select("doc_path", "split", "label", text_key("text").alias("k"))
    train = docs.where(F.col("split") == "train")
    per_text = train.groupBy("k").agg(F.count(F.lit(1)).alias("n_train_copies"))
    per_text_label = train.groupBy("k", "label").agg(F.count(F.lit(1)).alias("_same"))
    test = docs.where(F.col("split") == "test")
    return (
        test.join(per_text, "k", "inner")
        .join(per_text_label, ["k", "label"], "left")
        .select(
            "doc_path",
            "label",
            F.col("n_train_copies").cast("long"),
            (F.col("n_train_copies") - F.coalesce("_same", F.lit(0))).cast("long").alias("n_other_label"),
        )
    )


def read_log_quality(reads: DataFrame) -> DataFrame:
    """Per (split, label) of the raw log: rows, reads, paths, versions, late, unreadable, empty."""
    late = (F.unix_micros("ingested_at") - F.unix_micros("modified_at")) > F.lit(DAY_MICROS)
    per_read = reads.groupBy("read_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.any_value(F.struct(
            "doc_path", "split", "label", "modified_at", "ingested_at",
            F.col("body").isNull().alias("null_body"),
            has_tokens("body").alias("tokens"),
            late.alias("late"),
        )).alias("r"),
    ).select("read_id", "_copies", "r.*")
    per_path = per_read.groupBy("doc_path", "split", "label").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_reads"),
        F.count_if("late").alias("n_late"),
        F.max_by(F.struct("null_body", "tokens"), version_order()).alias("newest"),
    )
    return per_path.groupBy("split", "label").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_reads").cast("long").alias("n_reads"),
        F.count(F.lit(1)).alias("n_paths"),
        F.count_if(F.col("n_reads") >= 2).alias("n_versioned"),
        F.sum("n_late").cast("long").alias("n_late"),
        F.count_if(F.col("newest.null_body")).alias("n_null_body"),
        F.count_if(~F.col("newest.null_body") & ~F.col("newest.tokens")).alias("n_no_tokens"),
    )


def listing_differences(listing: DataFrame, reads: DataFrame) -> DataFrame:
    """Paths listed but never read, read but not listed, or with different sizes."""
    listed = listing.where(~is_hidden_name(file_name("doc_path"))).select(
        "doc_path", F.col("n_bytes").alias("listed_bytes")
    )
    visible = reads.where(~is_hidden_name(file_name("doc_path")))
    read = newest_reads(visible, ["doc_path", "n_bytes"]).select(
        "doc_path", F.col("n_bytes").alias("read_bytes")
    )
    both = listed.join(read, "doc_path", "full_outer")
    return both.where(
        F.col("listed_bytes").isNull() | F.col("read_bytes").isNull()
        | (F.col("listed_bytes") != F.col("read_bytes"))
    ).select("doc_path", F.col("listed_bytes").cast("long"), F.col("read_bytes").cast("long"))
