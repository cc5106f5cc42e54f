"""Tokens, lines, corpus construction, exports and plan shape on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from doclabel.functions.text import line_count, token_count, tokens
from doclabel.operators.documents import document_lengths, line_scan
from doclabel.operators.ranking import positions
from doclabel.sources.corpus import corpus_from_reads
from doclabel.sources.export import read_counts_tsv, write_counts_tsv

READ_SCHEMA = ("read_id bigint, doc_path string, split string, label string, body string, n_bytes bigint, "
               "modified_at timestamp, ingested_at timestamp")


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "text string").select(expr("text").alias("v")).first()["v"]


def test_token_rule(spark):
    assert _one(spark, tokens, " a\tb\r\nA\f1,000 ") == ["a", "b", "A", "1,000"]
    assert _one(spark, tokens, "x\x0by z w") == ["x\x0by", "z w"]
    assert _one(spark, tokens, "") == []
    assert _one(spark, token_count, " \t\r\n\f ") == 0


@pytest.mark.parametrize("text,n", [("", 0), ("a\n", 1), ("\n", 1), ("a b c", 1), ("a\n\nb", 3), ("a\r\nb\rc", 3),
                                    (" a\tb\r\nA\f1,000 ", 2), ("\r\n\r\n", 2), ("\r\r", 2)])
def test_line_rule(spark, text, n):
    assert _one(spark, line_count, text) == n
    docs = spark.createDataFrame([("p", text)], "doc_path string, text string")
    rows = line_scan(docs).orderBy("line_no").collect()
    assert len(rows) == n
    assert [r.line_no for r in rows] == list(range(1, n + 1))


def test_lines_rebuild_the_text(spark):
    text = "a\r\nb\rc\n\nd  \f e"
    docs = spark.createDataFrame([("p", text)], "doc_path string, text string")
    lines = [r.line for r in line_scan(docs).orderBy("line_no").collect()]
    assert lines == ["a", "b", "c", "", "d  \f e"]


def test_document_lengths(spark):
    docs = spark.createDataFrame(
        [("p", "train", "A", " a\tb\r\nA\f1,000 "), ("q", "test", "A", ""), ("r", "train", "B", "x x x")],
        "doc_path string, split string, label string, text string",
    )
    got = {r.doc_path: (r.n_tokens, r.n_terms, r.n_lines) for r in document_lengths(docs).collect()}
    assert got == {"p": (4, 4, 2), "q": (0, 0, 0), "r": (3, 1, 1)}


def _ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def test_corpus_keeps_newest_version(spark):
    # Made-up reads: a redelivered row, a newer version arriving first, a hidden file,
    # another folder and an unreadable file.
    rows = [
        (1, "input/train/A/a.txt", "train", "A", "old", 3, _ts(1), _ts(2)),
        (2, "input/train/A/a.txt", "train", "A", "new", 3, _ts(3), _ts(3)),
        (2, "input/train/A/a.txt", "train", "A", "new", 3, _ts(3), _ts(3)),
        (3, "input/train/A/a.txt", "train", "A", "late but old", 3, _ts(2), _ts(9)),
        (4, "input/train/A/.a.txt.crc", "train", "A", "crc", 3, _ts(1), _ts(1)),
        (5, "input/unsorted/A/b.txt", "unsorted", "A", "b", 1, _ts(1), _ts(1)),
        (6, "input/test/B b/2+3.txt", "test", "B b", None, 0, _ts(1), _ts(1)),
        (7, "input/test/B/t.txt", "test", "B", "same time", 1, _ts(4), _ts(4)),
        (8, "input/test/B/t.txt", "test", "B", "same time, larger id", 1, _ts(4), _ts(4)),
        (9, "input/test/B/_tmp.t.txt", "test", "B", "tmp", 1, _ts(4), _ts(4)),
    ]
    reads = spark.createDataFrame(rows, READ_SCHEMA)
    got = {r.doc_path: (r.split, r.label, r.file_name, r.text) for r in corpus_from_reads(reads).collect()}
    assert got == {
        "input/train/A/a.txt": ("train", "A", "a.txt", "new"),
        "input/test/B b/2+3.txt": ("test", "B b", "2+3.txt", ""),
        "input/test/B/t.txt": ("test", "B", "t.txt", "same time, larger id"),
    }


def test_counts_tsv_round_trip(spark, tmp_path):
    # Made-up terms that break naive CSV handling.
    terms = ['"q', '1,000', '3.00', 'a\\b', 'null', '#x', "it's", "x y", "été"]
    rows = [("01", t, i + 1) for i, t in enumerate(terms)] + [("B", "zz", 7), ("B", "aa", 2)]
    class_terms = spark.createDataFrame(rows, "label string, term string, n bigint")
    lines = write_counts_tsv(class_terms, str(tmp_path / "tsv"), str(tmp_path / "rank"), 3).collect()
    by_label = {}
    for r in sorted(lines, key=lambda r: (r.label, r.line_no)):
        by_label.setdefault(r.label, []).append(r.line)
    assert by_label["B"] == ["aa\t2", "zz\t7"]
    expected_01 = sorted((t for t in terms), key=lambda t: t.encode("utf-8"))
    assert [x.split("\t")[0] for x in by_label["01"]] == expected_01
    back = read_counts_tsv(spark, str(tmp_path / "tsv"))
    assert back.where(F.col("reason").isNotNull()).count() == 0
    assert sorted((r.label, r.term, r.n) for r in back.collect()) == sorted(rows)


def test_positions_match_row_number(spark, tmp_path):
    df = spark.createDataFrame([(g, f"k{i:04d}") for g in ("x", "y") for i in range(137)] + [("z", "only")],
                               "g string, k string").repartition(5)
    got = positions(df, ["g"], ["k"], str(tmp_path / "rank"), 7).collect()
    for r in got:
        assert r._pos == (0 if r.g == "z" else int(r.k[1:]))


def test_scoring_plan_has_no_python_and_prunes_columns(spark, sf_small):
    from doclabel.operators.model import fit, score
    from doclabel.plans.common import class_corpus
    from doclabel.sources.corpus import test_documents, training_documents

    docs = class_corpus(spark, sf_small, ["MORAV", "KESTL"])
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(label, [KESTL,MORAV])" in plan or "In(label" in plan
    assert "n_bytes" not in plan.split("ReadSchema")[1].split("\n")[0]
    import tempfile

    model = fit(training_documents(docs), "MORAV", "KESTL", tempfile.mkdtemp(prefix="run-") + "/m")
    scored = score(model, test_documents(docs))
    text = scored._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in text
