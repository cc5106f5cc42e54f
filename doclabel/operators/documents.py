"""Per-document operators: term vectors, lengths and lines.

Term vectors are aggregated per (document, term) before anything joins on the
term, which caps a frequent term at one row per document.  Documents are
first co-located by path (see :func:`by_document`), so the per-(document,
term) and per-document aggregations add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.functions.text import line_count, lines, split_pieces, strip_terminator, token_count, tokens


# Bytes of text whose terms one task counts: it holds a row for each term of each document.
COUNTED_AT_ONCE = 16 << 20


def counting_tasks(docs: DataFrame, text: str = "text") -> int:
    """How many tasks should count the terms of ``docs``, so that the memory of each stays the same as they grow.

    This reads the lengths of the texts, so ``docs`` should be a table.
    """
    size = docs.agg(F.sum(F.octet_length(text)).alias("bytes")).first()["bytes"] or 0
    return max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // COUNTED_AT_ONCE))


def document_tokens(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per token occurrence: columns ``keep`` plus ``term``.

    The split pieces are exploded and empty pieces (from leading or trailing
    separators) dropped afterwards, which is cheaper than removing them from
    the array first.
    """
    return docs.select(*keep, F.explode(split_pieces("text")).alias("term")).where(F.col("term") != "")


def by_document(docs: DataFrame, tasks: int | None = None) -> DataFrame:
    """``docs`` hash-partitioned by ``doc_path``, over ``tasks`` tasks if given (see :func:`counting_tasks`).

    Moving each document's text once is cheaper than moving its term vector,
    whose rows repeat the path for every distinct term; afterwards term
    counting and every per-document sum run without another shuffle.  When
    the input is already partitioned by path (the output of choosing
    versions), Spark drops this step.
    """
    return docs.repartition(tasks, "doc_path") if tasks else docs.repartition("doc_path")


def doc_terms(docs: DataFrame, keep: tuple[str, ...] = ("doc_path", "label"), tasks: int | None = None) -> DataFrame:
    """Term vectors: one row per (document, term) with ``tf`` occurrences."""
    keep = list(keep)
    if "doc_path" in keep:
        docs = by_document(docs, tasks)
    return (
        document_tokens(docs, keep)
        .groupBy(*keep, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def document_lengths(corpus: DataFrame) -> DataFrame:
    """Tokens, distinct terms and lines of every document."""
    toks = tokens("text")
    return corpus.select(
        "doc_path",
        "split",
        "label",
        F.size(toks).cast("long").alias("n_tokens"),
        F.size(F.array_distinct(toks)).cast("long").alias("n_terms"),
        line_count("text").alias("n_lines"),
    )


def line_scan(corpus: DataFrame) -> DataFrame:
    """One row per line of every document, numbered from 1, terminator removed."""
    return corpus.select(
        "doc_path", F.posexplode(lines("text")).alias("pos", "raw")
    ).select(
        "doc_path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        strip_terminator("raw").alias("line"),
    )


def word_count(docs: DataFrame) -> DataFrame:
    """Occurrences of every term over ``docs``."""
    return document_tokens(docs, []).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def doc_token_counts(docs: DataFrame) -> DataFrame:
    """doc_path, label and token count of every document (no explode)."""
    return docs.select("doc_path", "label", token_count("text").alias("n_tokens"))


def doc_line_counts(docs: DataFrame) -> DataFrame:
    """doc_path, label and line count of every document."""
    return docs.select("doc_path", "label", line_count("text").alias("n_lines"))
