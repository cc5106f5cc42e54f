"""Approximate profiles against exact values, and the legacy float-product scorer."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from doclabel.operators.counts import class_term_counts
from doclabel.operators.documents import document_lengths
from doclabel.plans import corpus_jobs, stored_jobs
from doclabel.plans.common import corpus
from doclabel.sources.corpus import training_documents


def test_approx_vocabulary_size(spark, sf_small):
    train = training_documents(corpus(spark, sf_small))
    exact = class_term_counts(train).select("term").distinct().count()
    est = corpus_jobs.approx_vocabulary_size(spark, sf_small).first()["vocab_estimate"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_terms_per_class(spark, sf_small):
    train = training_documents(corpus(spark, sf_small))
    exact = {r["label"]: r["c"] for r in class_term_counts(train).groupBy("label").count()
             .withColumnRenamed("count", "c").collect()}
    got = {r["label"]: r["terms_estimate"] for r in corpus_jobs.approx_distinct_terms_per_class(spark, sf_small).collect()}
    assert set(got) == {r["label"] for r in train.select("label").distinct().collect()}
    for label, est in got.items():
        assert abs(est - exact.get(label, 0)) <= 0.05 * exact.get(label, 0)


def test_approx_length_quantiles_rank_error(spark, sf_small):
    lengths = document_lengths(training_documents(corpus(spark, sf_small))).toPandas()
    got = corpus_jobs.approx_document_length_quantiles(spark, sf_small).toPandas().set_index("label")
    for label, group in lengths.groupby("label"):
        values = np.sort(group["n_tokens"].to_numpy())
        n = len(values)
        assert got.loc[label, "n_docs"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = int(np.searchsorted(values, values[math.ceil(q * n) - 1], side="left"))
            v = got.loc[label, col]
            ranks = np.nonzero(values == v)[0]
            assert len(ranks) > 0, (label, col, v)
            tol = max(1, 0.01 * n)
            assert min(abs(r - exact_rank) for r in range(ranks[0], ranks[-1] + 1)) <= tol + (ranks[-1] - ranks[0])


def test_approx_frequent_terms_bounds(spark, sf_small):
    exact = class_term_counts(training_documents(corpus(spark, sf_small))).toPandas()
    totals = exact.groupby("label")["n"].sum()
    got = corpus_jobs.approx_frequent_terms(spark, sf_small).toPandas()
    reported = {(r.label, r.term): r.n_estimate for r in got.itertuples()}
    for r in exact.itertuples():
        share = r.n / totals[r.label]
        if share >= 0.001:
            assert (r.label, r.term) in reported
        if share < 0.0009:
            assert (r.label, r.term) not in reported
        if (r.label, r.term) in reported:
            assert abs(reported[(r.label, r.term)] - r.n) <= 0.0001 * totals[r.label]


def _legacy_product(d_pos, d_neg, pos, neg, mass_pos, mass_neg, vocab, lines):
    """The legacy scorer's float arithmetic, replayed with numpy float32."""
    pro = np.float32(np.float32(d_pos) / np.float32(d_neg))
    for term, tf in lines:
        first = float(pos.get(term, 0)) if term in neg else 0.0
        second = float(neg.get(term, 0))
        rp = np.float32(np.float32(first + 1) / np.float32(vocab + mass_pos))
        rn = np.float32(np.float32(second + 1) / np.float32(vocab + mass_neg))
        with np.errstate(all="ignore"):
            factor = np.float64(math.pow(float(rp), tf)) / np.float64(math.pow(float(rn), tf))
            pro = np.float32(np.float64(pro) * factor)
    return pro


def test_float_product_matches_legacy_arithmetic(spark, tmp_path):
    # A made-up stored model, vectors and listing.
    pos = {"a": 50, "b": 3, "c": 7, "only_pos": 9}
    neg = {"a": 5, "b": 30, "d": 2}
    model = [(f"output/P/part-r-00000", i + 1, f"{t}\t{n}") for i, (t, n) in enumerate(sorted(pos.items()))]
    model += [(f"output/N/part-r-00000", i + 1, f"{t}\t{n}") for i, (t, n) in enumerate(sorted(neg.items()))]
    model += [("output/vocabulary/P/part-r-00000", 1, "60"), ("output/vocabulary/N/part-r-00000", 1, "40")]
    docs = {
        ("P", "x1"): [("a", 3), ("only_pos", 2), ("zz", 1)],
        ("P", "x2"): [("a", 400), ("b", 1)],
        ("N", "y1"): [("b", 500), ("a", 1)],
        ("N", "y2"): [("zz", 2000)],
        ("N", "y3"): [("c", 1), ("d", 2), ("a", 1), ("a", 1)],
    }
    vectors = [(f"output/test/{lab}/{name}/part-r-00000", i + 1, f"{t}\t{tf}")
               for (lab, name), lines in docs.items() for i, (t, tf) in enumerate(lines)]
    listing = [(f"input/train/P/p{i}.txt", 10, pd.Timestamp("2026-07-01")) for i in range(3)]
    listing += [("input/train/P/.p0.txt.crc", 1, pd.Timestamp("2026-07-01"))]
    listing += [(f"input/train/N/n{i}.txt", 10, pd.Timestamp("2026-07-01")) for i in range(2)]
    folder = tmp_path / "tables"
    folder.mkdir()
    pd.DataFrame(model, columns=["file_path", "line_no", "line"]).to_parquet(folder / "model_lines.parquet")
    pd.DataFrame(vectors, columns=["file_path", "line_no", "line"]).to_parquet(folder / "vector_lines.parquet")
    micros = {"coerce_timestamps": "us", "allow_truncated_timestamps": True}
    pd.DataFrame(listing, columns=["doc_path", "n_bytes", "listed_at"]).to_parquet(
        folder / "file_listing.parquet", **micros)
    pd.DataFrame([(1, "P", "N", None, pd.Timestamp("2026-01-01"))],
                 columns=["task_id", "positive", "negative", "note", "created_at"]).to_parquet(
        folder / "class_pairs.parquet", **micros)

    got = {r.doc_path: (r.odds, r.predicted) for r in
           stored_jobs.float_product_compat_scoring(spark, str(folder)).collect()}
    vocab = len(set(pos) | set(neg))
    for (lab, name), lines in docs.items():
        expected = _legacy_product(4, 2, pos, neg, 60, 40, vocab, lines)
        odds, predicted = got[f"output/test/{lab}/{name}"]
        if math.isnan(expected):
            assert math.isnan(odds) and predicted == "N"
        else:
            assert odds == pytest.approx(float(expected), rel=1e-6) or odds == float(expected)
            assert predicted == ("P" if expected >= 1 else "N")
    assert any(math.isinf(v[0]) for v in got.values())
    assert any(math.isnan(v[0]) for v in got.values())
