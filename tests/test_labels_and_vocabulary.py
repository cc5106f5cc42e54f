"""Suspect labels, training with unsorted documents, smaller vocabularies and new splits, against plain loops."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from doclabel.operators import documents
from doclabel.operators import unsorted as unsorted_module
from doclabel.operators.model import EmptyClassError
from doclabel.operators.resplit import resplit
from doclabel.operators.selection import metrics_by_vocabulary, vocabulary_sizes
from doclabel.operators.unsorted import train_with_unsorted
from doclabel.plans import corpus_jobs, maintenance_jobs, pair_jobs
from doclabel.plans.common import CORPUS_TABLE_SETTING

DOCS = "doc_path string, label string, text string"


def _tokens(text: str) -> list[str]:
    return [t for t in re.split(r"[ \t\n\r\f]+", text) if t]


def _scores(train: list[tuple[str, list[str]]], vocab: int, tokens: list[str]) -> dict[str, float]:
    """Score of every class of ``train`` (label, tokens) for one document."""
    n_docs, counts = Counter(lab for lab, _ in train), defaultdict(Counter)
    for lab, found in train:
        counts[lab].update(found)
    return {
        c: math.log(n / len(train)) + sum(math.log((counts[c][t] + 1) / (counts[c].total() + vocab)) for t in tokens)
        for c, n in n_docs.items()
    }


def _suspects(docs: list[tuple[str, str, str]]) -> dict[str, tuple[str, float]]:
    out = {}
    for path, label, text in docs:
        others = [(lab, _tokens(t)) for p, lab, t in docs if p != path]
        vocab = len({t for _, found in others for t in found})
        if not _tokens(text) or not vocab or label not in {lab for lab, _ in others}:
            continue
        scores = _scores(others, vocab, _tokens(text))
        predicted = min(c for c, s in scores.items() if s >= max(scores.values()) - 1e-9)
        if predicted != label:
            out[path] = (predicted, scores[predicted] - scores[label])
    return out


# Made-up documents: a copy under another label, an empty one, a class of one document, words seen once.
SMALL = [
    ("a1", "A", "wool wheat wool"), ("a2", "A", "wool coal once"), ("a3", "A", "tea rice tea"), ("a4", "A", ""),
    ("b1", "B", "tea rice"), ("b2", "B", "tea tea rice milk"), ("b3", "B", "wool wheat wool"), ("c1", "C", "tea wool"),
]


def _expectation_maximisation(train: list[tuple[str, list[str]]], others: list[list[str]]) -> dict[tuple[str, str], float]:
    labels = sorted({lab for lab, _ in train})
    vocab = {t for _, found in train for t in found} | {t for found in others for t in found}
    shares = None
    while True:
        docs, counts = Counter(lab for lab, _ in train), {c: Counter() for c in labels}
        for lab, found in train:
            counts[lab].update(found)
        for found, p in zip(others, shares or []):
            for c in labels:
                docs[c] += p[c]
                for t in found:
                    counts[c][t] += p[c]
        new = []
        for found in others:
            s = {c: math.log(docs[c]) + sum(math.log((counts[c][t] + 1) / (sum(counts[c].values()) + len(vocab))) for t in found) for c in labels}
            odds = {c: math.exp(x - max(s.values())) for c, x in s.items()}
            new.append({c: o / sum(odds.values()) for c, o in odds.items()})
        if shares is not None and all(abs(a[c] - b[c]) <= 1e-6 for a, b in zip(new, shares) for c in labels):
            return {(c, t): n for c in labels for t, n in counts[c].items() if n >= 0.5}
        shares = new


def test_unsorted_documents_count_with_their_probabilities(spark, tmp_path):
    # Made-up documents, with repeated, empty and unknown ones.
    others = ["wool wheat grain", "tea milk", "tea milk", "", "grain flour", "unknown words"]
    train = spark.createDataFrame(SMALL, DOCS)
    unsorted = spark.createDataFrame([(f"u{i}", t) for i, t in enumerate(others)], "doc_path string, text string")
    expected = _expectation_maximisation([(lab, _tokens(t)) for _, lab, t in SMALL], [_tokens(t) for t in others])
    got = {(r.label, r.term): r.n for r in train_with_unsorted(train, unsorted, str(tmp_path / "m")).collect()}
    assert got == pytest.approx(expected, abs=1e-6)
    totals = {r.label: r for r in spark.read.parquet(str(tmp_path / "m/class_totals")).collect()}
    assert sum(r.n_docs for r in totals.values()) == pytest.approx(len(SMALL) + len(others))
    assert totals["A"].vocab_size == len({t for text in others + [d[2] for d in SMALL] for t in _tokens(text)})

    alone = train_with_unsorted(train, unsorted.limit(0), str(tmp_path / "alone"))
    assert {(r.label, r.term): r.n for r in alone.collect()} == _expectation_maximisation([(lab, _tokens(t)) for _, lab, t in SMALL], [])
    with pytest.raises(EmptyClassError):
        train_with_unsorted(train.where("text = ''"), unsorted.where("text = ''"), str(tmp_path / "none"))


def _information(docs: list[tuple[str, set[str]]], term: str) -> float:
    total, out = len(docs), 0.0
    for c in ("A", "B"):
        for has in (True, False):
            n = sum(lab == c and (term in found) == has for lab, found in docs)
            if n:
                out += n / total * math.log(n * total / (sum(lab == c for lab, _ in docs) * sum((term in f) == has for _, f in docs)))
    return round(out, 12)


def test_smaller_vocabularies_equal_training_on_shortened_texts(spark, tmp_path):
    # Made-up documents whose words tell more or less about the class.
    train = [(f"t{i}", "AB"[i % 2], " ".join(f"w{j}" for j in range(1, 130) if (i * j) % (j % 7 + 2) < 2 or (j % 5 == i % 2))) for i in range(12)]
    train.append(("t99", "B", ""))
    test = [(f"s{i}", "AB"[i % 3 == 0], " ".join(f"w{j}" for j in range(i, 140, i + 2))) for i in range(15)] + [("s99", "A", "")]
    frames = [spark.createDataFrame(d, DOCS) for d in (train, test)]
    got = {r.n_terms: r for r in metrics_by_vocabulary(*frames, "A", "B", str(tmp_path / "ranked"), 4).collect()}

    docs = [(lab, set(_tokens(t))) for _, lab, t in train]
    vocab = sorted(set().union(*(f for _, f in docs)), key=lambda t: (-_information(docs, t), t))
    assert sorted(got) == vocabulary_sizes(len(vocab)) == [10, 100, len(vocab)]
    for size, row in got.items():
        dropped = set(vocab[size:])
        kept = [(lab, [t for t in _tokens(text) if t not in dropped]) for _, lab, text in train]
        cases = Counter()
        for _, lab, text in test:
            s = _scores(kept, size, [t for t in _tokens(text) if t not in dropped])
            cases[lab, "A" if s["A"] >= s["B"] - 1e-9 else "B"] += 1
        assert (row.tp, row.fp, row.tn, row.fn) == (cases["A", "A"], cases["B", "A"], cases["B", "B"], cases["A", "B"])
        assert row.cutoff == pytest.approx(_information(docs, vocab[size - 1]), abs=1e-12)


def test_full_vocabulary_equals_plain_evaluation(spark, sf_small):
    rows = sorted(pair_jobs.select_vocabulary(spark, sf_small).collect())
    assert tuple(rows[-1])[2:] == tuple(pair_jobs.train_and_evaluate(spark, sf_small).first())
    assert [r.n_terms for r in rows] == vocabulary_sizes(rows[-1].n_terms)
    assert vocabulary_sizes(10) == [10] and vocabulary_sizes(11) == [10, 11] and vocabulary_sizes(3) == [3]


def test_new_split_keeps_equal_texts_together(spark, tmp_path):
    texts = ["same", "same", "", "", " ", "x1", "x2", "x3", "x4", "x5", "same", "x6"]
    rows = [(f"input/train/A/{i:02d}", "test" if i % 2 else "train", "B" if i == 10 else "A", t) for i, t in enumerate(texts)]
    corpus = spark.createDataFrame(rows, "doc_path string, split string, label string, text string")
    got = {int(r.doc_path[-2:]): r.split for r in resplit(corpus, str(tmp_path / "groups"), 3).collect()}
    # Groups of class A in order: 0 (with 1 and 10), 2, 3, 4, 5, 6, 7, 8, 9, 11.
    assert sorted(i for i, s in got.items() if s == "test") == [5, 11] and len(got) == len(rows)


def test_new_split_has_no_leakage_and_is_stable(spark, odd_dir, tmp_path):
    before = {r.doc_path: r for r in corpus_jobs.corpus_scan(spark, odd_dir).collect()}
    first = corpus_jobs.resplit_corpus(spark, odd_dir, out_dir=str(tmp_path / "run")).collect()
    assert len(first) == len(before)
    assert all((r.label, r.file_name, r.text, r.modified_at) == before[r.doc_path][2:] for r in first)
    spark.conf.set(CORPUS_TABLE_SETTING, str(tmp_path / "run/corpus"))
    try:
        assert maintenance_jobs.split_leakage(spark, odd_dir).count() == 0
        assert sorted(corpus_jobs.resplit_corpus(spark, odd_dir).collect()) == sorted(first)
        assert pair_jobs.train_and_evaluate(spark, odd_dir).first().accuracy is not None
    finally:
        spark.conf.unset(CORPUS_TABLE_SETTING)


def test_rounds_with_unsorted_documents_broadcast_nothing(spark, tmp_path, monkeypatch):
    plans, write = {}, unsorted_module.write_table

    def planned(df, path, *args, **kwargs):
        plans[path.rpartition("/")[2]] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, path, *args, **kwargs)

    monkeypatch.setattr(unsorted_module, "write_table", planned)
    others = spark.createDataFrame([("u1", "wool tea"), ("u2", "milk")], "doc_path string, text string")
    train_with_unsorted(spark.createDataFrame(SMALL, DOCS), others, str(tmp_path / "m"))
    rounds = {name: plan for name, plan in plans.items() if name.startswith(("added-", "probabilities-"))}
    assert len(rounds) >= 3 and not any("Broadcast" in plan for plan in rounds.values())
