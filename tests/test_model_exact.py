"""The two-class model on a small corpus with hand-computed scores.

Documents 1-4 train the model (A is positive); 5-11 are scored.  The term
counts follow the worked example of Manning, Raghavan and Schuetze,
Introduction to Information Retrieval, chapter 13.  The text is made up.
"""

from __future__ import annotations

import math

import pytest

from doclabel.operators.evaluation import evaluate
from doclabel.operators.model import EmptyClassError, fit, load_model, score, term_likelihoods

TRAIN = [
    ("d1", "A", "wool wheat wool"),
    ("d2", "A", "wool wool coal"),
    ("d3", "A", "wool gold"),
    ("d4", "B", "tea rice wool"),
]
TEST = [
    ("d5", "A", "wool wool wool tea rice"),
    ("d6", "B", "tea rice"),
    ("d7", "A", "zz zz zz"),
    ("d8", "B", ""),
    ("d9", "A", "coal"),
    ("d10", "A", "coal gold wheat"),
    ("d11", "B", " ".join(["zz"] * 400)),
]
# Expected log odds: default, positive-only masking, masking with line totals.
EXPECTED = {
    "d5": (0.798991, 0.798991, 1.751583),
    "d6": (-1.171348, -1.171348, -0.790311),
    "d7": (-0.226886, -0.226886, 0.344669),
    "d8": (1.098612, 1.098612, 1.098612),
    "d9": (1.349927, 0.656780, 0.847298),
    "d10": (1.852556, -0.226886, 0.344669),
    "d11": (-175.634489, -175.634489, -99.427159),
}


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_path string, label string, text string")


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    return fit(_docs(spark, TRAIN), "A", "B", str(tmp_path_factory.mktemp("model") / "m"))


@pytest.mark.parametrize("mode,mass,mask", [(0, "tokens", False), (1, "tokens", True), (2, "lines", True)])
def test_log_odds_match_hand_computed_values(spark, model, mode, mass, mask):
    got = {r["doc_path"]: r["log_odds"] for r in score(model, _docs(spark, TEST), mass, mask).collect()}
    for doc, expected in EXPECTED.items():
        assert got[doc] == pytest.approx(expected[mode], abs=1e-6), doc


def test_model_numbers(model):
    assert (model.pos.n_docs, model.neg.n_docs) == (3, 1)
    assert (model.pos.n_tokens, model.neg.n_tokens) == (8, 3)
    assert (model.pos.n_lines, model.neg.n_lines) == (3, 1)
    assert model.vocab_size == 6


def test_default_metrics(spark, model):
    row = evaluate(score(model, _docs(spark, TEST)), "A", "B").first()
    assert (row.tp, row.fp, row.tn, row.fn) == (3, 1, 2, 1)
    assert row.precision == pytest.approx(0.75)
    assert row.recall == pytest.approx(0.75)
    assert row.f1 == pytest.approx(0.75)
    assert row.accuracy == pytest.approx(5 / 7)


def test_long_document_stays_finite(spark, model):
    row = score(model, _docs(spark, [("x", "B", " ".join(["zz"] * 100_000))])).first()
    assert math.isfinite(row.log_odds) and row.predicted == "B"


def test_tie_goes_to_positive(spark, tmp_path):
    m = fit(_docs(spark, [("a", "A", "x"), ("b", "B", "y")]), "A", "B", str(tmp_path / "m"))
    row = score(m, _docs(spark, [("t", "A", "x y")])).first()
    assert row.log_odds == pytest.approx(0.0, abs=1e-12)
    assert row.predicted == "A"


def test_undefined_ratios_are_null(spark, tmp_path):
    preds = spark.createDataFrame([("a", "A", "B"), ("b", "B", "B")], "doc_path string, label string, predicted string")
    row = evaluate(preds, "A", "B").first()
    assert row.precision is None and row.recall == 0.0 and row.f1 is None


def test_empty_training_document_counts_as_document(spark, tmp_path):
    m = fit(_docs(spark, TRAIN + [("d0", "A", "")]), "A", "B", str(tmp_path / "m"))
    assert m.pos.n_docs == 4 and m.pos.n_tokens == 8 and m.vocab_size == 6


def test_unlisted_class_changes_nothing(spark, tmp_path):
    m = fit(_docs(spark, TRAIN + [("z", "C", "wool coal new words")]), "A", "B", str(tmp_path / "m"))
    assert m.vocab_size == 6 and m.pos.n_tokens == 8 and m.neg.n_tokens == 3


def test_missing_class_fails_before_writing(spark, tmp_path):
    target = tmp_path / "m"
    with pytest.raises(EmptyClassError):
        fit(_docs(spark, TRAIN), "A", "C", str(target))
    assert not target.exists()


def test_no_tokens_fails(spark, tmp_path):
    with pytest.raises(EmptyClassError):
        fit(_docs(spark, [("a", "A", " "), ("b", "B", "\n")]), "A", "B", str(tmp_path / "m"))


def test_swapping_classes_negates_scores(spark, model, tmp_path):
    swapped = fit(_docs(spark, TRAIN), "B", "A", str(tmp_path / "swapped"))
    a = {r["doc_path"]: r["log_odds"] for r in score(model, _docs(spark, TEST)).collect()}
    b = {r["doc_path"]: r["log_odds"] for r in score(swapped, _docs(spark, TEST)).collect()}
    for doc in a:
        assert a[doc] == pytest.approx(-b[doc], abs=1e-9)


def test_likelihoods_sum_to_one(model):
    rows = term_likelihoods(model).collect()
    for label in ("A", "B"):
        assert sum(math.exp(r["log_p"]) for r in rows if r["label"] == label) == pytest.approx(1.0)


def test_saved_model_scores_the_same(spark, model, tmp_path):
    loaded = load_model(spark, str(model.class_terms.inputFiles()[0]).rsplit("/class_terms", 1)[0])
    a = {r["doc_path"]: r["log_odds"] for r in score(model, _docs(spark, TEST)).collect()}
    b = {r["doc_path"]: r["log_odds"] for r in score(loaded, _docs(spark, TEST).repartition(3)).collect()}
    assert a == pytest.approx(b)


def test_shuffle_join_path_gives_same_scores(spark, model, monkeypatch):
    import doclabel.operators.model as model_module
    from doclabel.operators import term_join

    real = term_join.join_terms

    def no_broadcast(*args, **kwargs):
        kwargs["broadcast_max_terms"] = 0
        return real(*args, **kwargs)

    monkeypatch.setattr(model_module, "join_terms", no_broadcast)
    monkeypatch.setattr(term_join, "HOT_TERMS_MAX", 2)
    got = {r["doc_path"]: r["log_odds"] for r in score(model, _docs(spark, TEST)).collect()}
    for doc, expected in EXPECTED.items():
        assert got[doc] == pytest.approx(expected[0], abs=1e-6), doc
