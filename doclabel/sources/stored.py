"""Read stored model files: class term counts, class totals and document vectors.

The files arrive as rows ``(file_path, line_no, line)``.  Paths follow the
layout ``output/<label>/<part>`` for class counts,
``output/vocabulary/<label>/<part>`` for one-number class totals and
``output/test/<label>/<doc_file>/<part>`` for document vectors.

Lines are validated, never trusted: every line is checked once and either accepted
or set aside with a reason; no bad line fails the job or is counted.  Identical
lines repeated within a file count once; a file that gives one term two different
counts has all of that term's lines set aside, and a total file with more than one
line all its lines.  Those checks are per-(file, term) aggregations with map-side
partial aggregation, so no file or term is gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.functions.count_lines import count_line, number_line

RESERVED_FOLDERS = ("TOTAL", "test", "vocabulary")
QUARANTINE_COLUMNS = ["file_path", "line_no", "line", "reason"]


def _check(lines: DataFrame) -> DataFrame:
    """Add term, n and reason (NULL when accepted) to lines with ``kind``, ``label`` and ``doc_file``.

    ``term`` is NULL for count lines of a wrong form and empty for totals.
    """
    kind = F.col("kind")
    parsed = lines.withColumns({"_c": F.when(kind.isin("counts", "vector"), count_line("line")),
                                "_t": F.when(kind == "total", number_line("line"))})
    parsed = parsed.select(
        "file_path", "line_no", "line", "kind", "label", "doc_file",
        F.when(kind == "total", F.lit("")).otherwise(F.col("_c.term")).alias("term"),
        F.coalesce("_c.n", "_t.n").alias("n"),
        F.when(kind == "other", F.lit("unexpected path")).otherwise(F.coalesce("_c.reason", "_t.reason")).alias("reason"),
    )
    at_odds = F.when(F.first("kind") == "total", F.count(F.lit(1)) > 1).otherwise(F.min("n") != F.max("n"))
    groups = parsed.where("term is not null").groupBy("file_path", "term").agg(at_odds.alias("_at_odds")).where("_at_odds")
    fault = F.when(kind == "total", F.lit("more than one line in a total file")).otherwise(
        F.lit("conflicting counts for one term"))
    return parsed.join(groups, ["file_path", "term"], "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_at_odds"), fault))
    ).select(*parsed.columns)


def check_model_lines(model_lines: DataFrame) -> DataFrame:
    """Every line of a stored model with what it says, or the reason why it is set aside."""
    p = F.split(F.col("file_path"), "/", -1)
    counts = (F.size(p) == 3) & (p[0] == "output") & ~p[1].isin("test", "vocabulary")
    totals = (F.size(p) == 4) & (p[0] == "output") & (p[1] == "vocabulary")
    return _check(model_lines.select(
        "file_path", F.col("line_no").cast("int").alias("line_no"), "line",
        F.when(counts, "counts").when(totals, "total").otherwise("other").alias("kind"),
        F.when(counts, p[1]).when(totals, p[2]).alias("label"),
        F.lit(None).cast("string").alias("doc_file"),
    ))


def check_vector_lines(vector_lines: DataFrame) -> DataFrame:
    """The same for lines of document vectors; those at another path have no label."""
    p = F.split(F.col("file_path"), "/", -1)
    placed = (F.size(p) == 5) & (p[0] == "output") & (p[1] == "test")
    return _check(vector_lines.select(
        "file_path", F.col("line_no").cast("int").alias("line_no"), "line", F.lit("vector").alias("kind"),
        F.when(placed, p[2]).alias("label"), F.when(placed, p[3]).alias("doc_file"),
    ))


def quarantined(checked: DataFrame) -> DataFrame:
    """The lines set aside, with a short reason."""
    return checked.where("reason is not null").select(*QUARANTINE_COLUMNS)


def _accepted(checked: DataFrame, kind: str, keys: list[str], count: str) -> DataFrame:
    """Counts of accepted lines: repeated lines of a file count once, different files add."""
    rows = checked.where((F.col("kind") == kind) & F.col("reason").isNull() & F.col("label").isNotNull())
    per_file = rows.groupBy("file_path", *keys, "term").agg(F.min("n").alias("n"))
    return per_file.groupBy(*keys, "term").agg(F.sum("n").cast("long").alias(count))


def accepted_counts(checked: DataFrame) -> DataFrame:
    """label, term, n from checked model lines."""
    return _accepted(checked.where(~F.col("label").isin(*RESERVED_FOLDERS)), "counts", ["label"], "n")


def accepted_vectors(checked: DataFrame) -> DataFrame:
    """label, doc_file, term, tf from checked vector lines."""
    return _accepted(checked, "vector", ["label", "doc_file"], "tf")


def accepted_totals(checked: DataFrame) -> DataFrame:
    """label, mass, n_files from checked model lines."""
    rows = checked.where("kind = 'total' and reason is null and label != 'TOTAL'")
    return rows.groupBy("label").agg(F.sum("n").cast("long").alias("mass"), F.count(F.lit(1)).alias("n_files"))


def stored_counts(model_lines: DataFrame) -> DataFrame:
    """label, term, n from valid class count lines; counts of different files add."""
    return accepted_counts(check_model_lines(model_lines))


def stored_vectors(vector_lines: DataFrame) -> DataFrame:
    """label, doc_file, term, tf from valid vector lines; part files of a document add."""
    return accepted_vectors(check_vector_lines(vector_lines))


def stored_mass(model_lines: DataFrame) -> DataFrame:
    """label, mass, n_files over valid one-number class total files."""
    return accepted_totals(check_model_lines(model_lines))
