"""Turn the log of file reads into the current labelled corpus.

The log holds one row per read of ``input/<split>/<label>/<file>``.  Reads can
be redelivered (identical rows), a path can have several versions, and old
versions can arrive late.  The corpus keeps, for every path, the read with the
latest ``modified_at``, then latest ``ingested_at``, then largest ``read_id``.

The choice is one ``max_by`` aggregation keyed by path.  Catalyst runs it as a
partial aggregation before the shuffle, so a path with very many repeated reads
is reduced inside each input partition and never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.functions.text import file_name, is_hidden_name

CORPUS_COLUMNS = ["doc_path", "split", "label", "file_name", "text", "modified_at"]
CORPUS_SPLITS = ("train", "test")
VERSION_COLUMNS = ["doc_path", "split", "label", "body", "modified_at", "ingested_at", "read_id"]


def version_order() -> Column:
    """Ordering key of the versions of one path: newest is largest."""
    return F.struct("modified_at", "ingested_at", "read_id")


def newest_reads(reads: DataFrame, keep: list[str]) -> DataFrame:
    """One row per ``doc_path``: columns ``keep`` of its newest read."""
    others = [c for c in keep if c != "doc_path"]
    return (
        reads.groupBy("doc_path")
        .agg(F.max_by(F.struct(*others), version_order()).alias("_newest"))
        .select("doc_path", *[F.col(f"_newest.{c}").alias(c) for c in others])
    )


def visible_reads(reads: DataFrame, splits: Column | None = None) -> DataFrame:
    """Reads of non-hidden files whose split passes ``splits`` (train/test by default)."""
    keep = F.col("split").isin(*CORPUS_SPLITS) if splits is None else splits
    return reads.where(keep).where(~is_hidden_name(file_name("doc_path")))


def batch_versions(reads: DataFrame) -> DataFrame:
    """Newest visible train/test version of each path within ``reads``."""
    return newest_reads(visible_reads(reads), VERSION_COLUMNS)


def corpus_from_reads(reads: DataFrame, splits: Column | None = None) -> DataFrame:
    """The current corpus: one row per visible path with its newest version.

    Columns: doc_path, split, label, file_name, text (NULL body read as ''),
    modified_at.  Text, labels and paths are kept byte for byte.
    """
    newest = newest_reads(
        visible_reads(reads, splits),
        ["doc_path", "split", "label", "body", "modified_at"],
    )
    return newest.select(
        "doc_path",
        "split",
        "label",
        file_name("doc_path").alias("file_name"),
        F.coalesce(F.col("body"), F.lit("")).alias("text"),
        "modified_at",
    )


def training_documents(corpus: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Training split of the corpus, optionally restricted to ``labels``."""
    df = corpus.where(F.col("split") == "train")
    return df.where(F.col("label").isin(*labels)) if labels is not None else df


def test_documents(corpus: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Test split of the corpus, optionally restricted to ``labels``."""
    df = corpus.where(F.col("split") == "test")
    return df.where(F.col("label").isin(*labels)) if labels is not None else df


def union_corpora(*corpora: DataFrame) -> DataFrame:
    """All rows of several corpora (for example one per class folder), matched by column name."""
    out = corpora[0]
    for c in corpora[1:]:
        out = out.unionByName(c)
    return out
