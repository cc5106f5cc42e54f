"""Token and line rules against a plain-Python statement of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from doclabel.functions.text import has_tokens, line_count, token_count, tokens
from doclabel.operators.documents import line_scan

SEPARATORS = re.compile(r"[ \t\n\r\f]+")
LINE = re.compile(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+")
ALPHABET = st.sampled_from(list("ab A\t\n\r\f\x0b\xa0,.\"\\é字"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)


def python_tokens(text: str) -> list[str]:
    return [t for t in SEPARATORS.split(text) if t]


def python_lines(text: str) -> list[str]:
    return [re.sub(r"(\r\n|\r|\n)$", "", m) for m in LINE.findall(text)]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_tokens_and_lines_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "doc_path string, text string")
    rows = df.select("doc_path", "text", tokens("text").alias("t"), token_count("text").alias("n"),
                     line_count("text").alias("l"), has_tokens("text").alias("h")).collect()
    lines = {}
    for r in line_scan(df).collect():
        lines.setdefault(r.doc_path, []).append((r.line_no, r.line))
    for r in rows:
        expected = python_tokens(r.text)
        assert r.t == expected
        assert r.n == len(expected)
        assert r.h == bool(expected)
        assert r.l == len(python_lines(r.text))
        assert [x for _, x in sorted(lines.get(r.doc_path, []))] == python_lines(r.text)
