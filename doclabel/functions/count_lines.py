r"""Validation of stored ``term<TAB>count`` and one-number lines.

A valid count line is a non-empty term without TAB, one TAB, then 1 to 19
ASCII digits whose value fits a signed 64-bit integer, and nothing else.  A
valid number line is 1 to 19 ASCII digits that fit a signed 64-bit integer.
The patterns end in ``\z`` because a Java ``$`` also matches before a final
CR or LF, which would accept a line with a trailing CR.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_LINE = r"^([^\t]+)\t([0-9]{1,19})\z"
NUMBER_LINE = r"^[0-9]{1,19}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(digits: Column) -> Column:
    """Digits as bigint, NULL when they exceed the signed 64-bit range."""
    return digits.try_cast("long")


def count_line(line: Column | str) -> Column:
    """Struct(term, n, reason) for a count line; ``reason`` is NULL when valid."""
    ln = _col(line)
    shaped = ln.rlike(COUNT_LINE)
    term = F.regexp_extract(ln, COUNT_LINE, 1)
    digits = F.regexp_extract(ln, COUNT_LINE, 2)
    n = parse_number(digits)
    reason = (
        F.when(ln == "", F.lit("empty line"))
        .when(~ln.contains("\t"), F.lit("no tab"))
        .when(ln.startswith("\t"), F.lit("empty term"))
        .when(F.size(F.split(ln, "\t", -1)) > 2, F.lit("more than one tab"))
        .when(~shaped, F.lit("count is not 1 to 19 digits"))
        .when(n.isNull(), F.lit("count beyond 64 bits"))
    )
    return F.struct(
        F.when(reason.isNull(), term).alias("term"),
        F.when(reason.isNull(), n).alias("n"),
        reason.alias("reason"),
    )


def number_line(line: Column | str) -> Column:
    """Struct(n, reason) for a one-number line; ``reason`` is NULL when valid."""
    ln = _col(line)
    n = parse_number(ln)
    reason = (
        F.when(~ln.rlike(NUMBER_LINE), F.lit("not 1 to 19 digits"))
        .when(n.isNull(), F.lit("number beyond 64 bits"))
    )
    return F.struct(F.when(reason.isNull(), n).alias("n"), reason.alias("reason"))
