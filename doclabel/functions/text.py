"""Column expressions that fix how text is cut into tokens and lines.

A token is a maximal run of characters other than space, tab, LF, CR and form
feed.  Vertical tab, no-break space and every other character belong to the
token; there is no case folding or normalisation.  A line is a run of
characters other than CR and LF followed by one terminator (CRLF, a lone CR or
a lone LF), or a non-empty unterminated run at the end of the text.

All expressions are built from JVM-side functions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, LF, CR, form feed (Java regex).
TOKEN_SEPARATORS = r"[ \t\n\r\f]+"
# One character that belongs to a token (Java regex).
TOKEN_CHAR = r"[^ \t\n\r\f]"
# One line with its terminator, or a final unterminated run (Java regex).
LINE_PATTERN = r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+"
# A line terminator at the end of a matched line.
LINE_TERMINATOR = r"(?:\r\n|\r|\n)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; empty for NULL or blank text."""
    parts = F.split(F.coalesce(_col(text), F.lit("")), TOKEN_SEPARATORS, -1)
    return F.array_remove(parts, "")


def split_pieces(text: Column | str) -> Column:
    """``text`` split on separator runs; may hold an empty first or last piece."""
    return F.split(F.coalesce(_col(text), F.lit("")), TOKEN_SEPARATORS, -1)


def has_tokens(text: Column | str) -> Column:
    """True when ``text`` holds at least one token (a regex find, no split)."""
    return F.coalesce(_col(text), F.lit("")).rlike(TOKEN_CHAR)


def token_count(text: Column | str) -> Column:
    """Number of tokens in ``text`` (0 for NULL or blank text)."""
    return F.size(tokens(text)).cast("long")


def _occurrences(text: Column, needle: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))).cast(
        "long"
    ) / F.lit(len(needle))


def line_count(text: Column | str) -> Column:
    """Number of lines in ``text`` without running a regular expression.

    Each terminator ends one line (CRLF counts once) and a non-empty run after
    the last terminator is one more line.
    """
    t = F.coalesce(_col(text), F.lit(""))
    terminators = _occurrences(t, "\n") + _occurrences(t, "\r") - _occurrences(t, "\r\n")
    ends_open = (F.length(t) > 0) & ~(t.endswith("\n") | t.endswith("\r"))
    return (terminators + F.when(ends_open, 1).otherwise(0)).cast("long")


def lines(text: Column | str) -> Column:
    """Array of the lines of ``text``, each still carrying its terminator."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(LINE_PATTERN), 0)


def strip_terminator(line: Column | str) -> Column:
    """``line`` without its trailing CRLF, CR or LF."""
    return F.regexp_replace(_col(line), LINE_TERMINATOR, "")


def file_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden_name(name: Column | str) -> Column:
    """True for hidden or temporary file names (starting with '.' or '_')."""
    n = _col(name)
    return n.startswith(".") | n.startswith("_")
