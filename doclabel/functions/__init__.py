"""Column expressions shared by the operators."""

from doclabel.functions.count_lines import count_line, number_line
from doclabel.functions.ratios import quality_columns, safe_ratio
from doclabel.functions.text import (
    LINE_PATTERN,
    TOKEN_SEPARATORS,
    file_name,
    is_hidden_name,
    line_count,
    lines,
    strip_terminator,
    token_count,
    tokens,
)

__all__ = [
    "LINE_PATTERN",
    "TOKEN_SEPARATORS",
    "count_line",
    "file_name",
    "is_hidden_name",
    "line_count",
    "lines",
    "number_line",
    "quality_columns",
    "safe_ratio",
    "strip_terminator",
    "token_count",
    "tokens",
]
