"""A new division of the corpus into training and test documents that no text crosses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.functions.text import has_tokens
from doclabel.operators.ranking import positions

# One group of equal texts in so many goes to the test split.
TEST_EVERY = 5


def resplit(corpus: DataFrame, path: str, partitions: int) -> DataFrame:
    """``corpus`` with a new ``split``; documents of equal text stay together.

    A group belongs to the class of its smallest path.  Within each class every fifth group, in
    order of those paths, is for testing; the old split has no influence.  Documents
    without tokens stand alone.  Texts are compared by SHA-256 and are moved only once, with
    the result; the numbering of the groups is written to ``path``.
    """
    # A path has a slash and so never equals a digest.
    group = F.when(has_tokens("text"), F.sha2("text", 256)).otherwise(F.concat(F.lit("/"), "doc_path"))
    grouped = corpus.withColumn("group", group)
    groups = grouped.groupBy("group").agg(
        F.min("doc_path").alias("first_path"), F.min_by("label", "doc_path").alias("first_label")
    )
    numbered = positions(groups, ["first_label"], ["first_path"], path, partitions)
    split = F.when(F.col("_pos") % TEST_EVERY == TEST_EVERY - 1, "test").otherwise("train")
    return grouped.drop("split").join(numbered.select("group", split.alias("split")), "group").select(*corpus.columns)
