"""Document quality by regularised quadratic discriminant analysis of text statistics.

Every text gives a vector of transformed statistics (length, character classes,
repetition, line shape).  Each quality class is a Gaussian whose covariance is
shrunk towards the classes' shared covariance and its diagonal.  The score is the
probability of the good class, from the difference of the two log densities.
Only the text enters a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.llm import words as W
from doclabel.llm.stages import ids_and_texts, map_batches, staged
from doclabel.sources.tables import read_table

ACCEPTED = 0.7
# Weights of the shared covariance and of its diagonal in each class's covariance.
SHARED_WEIGHT = 0.1
DIAGONAL_WEIGHT = 0.05
# Byte classes: 0 other, 1 lower case, 2 upper case, 3 digit, 4 sentence mark, 5 other symbol, 6 space.
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[33:127] = 5
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 1, 2, 3
_CLASS[[ord(c) for c in ".,;:?'\"-()"]] = 4
_CLASS[[9, 10, 11, 12, 13, 32]] = 6
_CLASSES = 7
STATISTICS = 11


def _log_share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.log((part + 0.5) / (whole + 1.0) + 0.01)


def statistics(texts: list[bytes]) -> np.ndarray:
    """(texts x STATISTICS) transformed statistics; an empty text has finite ones too."""
    found = [np.zeros((0, STATISTICS))]
    for block in W.scan(texts):
        n = block.n_texts
        raw = np.frombuffer(block.data, dtype=np.uint8)[1:]
        owner = np.repeat(np.arange(n), np.diff(block.text_starts))
        counts = np.bincount(owner * _CLASSES + _CLASS[raw[: len(owner)]], minlength=n * _CLASSES)
        _, lower, upper, digits, marks, symbols, _ = counts.reshape(n, _CLASSES).T
        size = np.diff(block.text_starts) - 1
        n_words = np.diff(block.offsets)
        lines = np.bincount(owner[raw[: len(owner)] == 10], minlength=n)
        order = np.lexsort((block.hashes, block.text))
        hashes, text = block.hashes[order], block.text[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        distinct = np.bincount(text[new], minlength=n)
        triples, whole = W.windows(block.hashes, block.text, 3)
        triples, text = triples[whole], block.text[whole]
        order = np.lexsort((triples, text))
        again = np.zeros(len(triples), dtype=bool)
        again[1:] = (triples[order][1:] == triples[order][:-1]) & (text[order][1:] == text[order][:-1])
        repeated = np.bincount(text[order][again], minlength=n)
        doubled = np.zeros(len(block.text), dtype=bool)
        doubled[1:] = (block.hashes[1:] == block.hashes[:-1]) & (block.text[1:] == block.text[:-1])
        bare = ~np.isin(_CLASS[raw[block.starts - 1]], (0, 1, 2))
        found.append(
            np.column_stack(
                [
                    np.log1p(n_words),
                    np.log1p((size - n_words).clip(0) / (n_words + 1.0)),
                    _log_share(upper, upper + lower),
                    _log_share(digits, size),
                    _log_share(marks, size),
                    _log_share(symbols, size),
                    _log_share(np.bincount(block.text[bare], minlength=n), n_words),
                    np.log((distinct + 1.0) / (n_words + 1.0)),
                    _log_share(repeated, n_words),
                    _log_share(lines, n_words),
                    _log_share(np.bincount(block.text[doubled], minlength=n), n_words),
                ]
            )
        )
    return np.concatenate(found)


@dataclass
class Gaussian:
    """Mean, inverse Cholesky factor of the covariance, and log weight of a class."""

    mean: np.ndarray
    factor: np.ndarray
    weight: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        distance = np.square((x - self.mean) @ self.factor.T).sum(axis=1)
        return self.weight + np.log(np.diag(self.factor)).sum() - distance / 2


@dataclass
class QualityModel:
    """Both classes, or only the share of good labels where one class has too few rows."""

    good: Gaussian | None
    bad: Gaussian | None
    share: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        if self.good is None or self.bad is None:
            return np.full(len(x), self.share)
        margin = self.good.log_density(x) - self.bad.log_density(x)
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def fit(vectors: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``vectors`` (doc_id, x) whose ``labels`` (doc_id, quality) are 0 or 1.

    Counts, sums and products of all labelled rows are aggregated by class; only
    these two rows reach the driver.
    """
    x = [F.col("x")[i] for i in range(STATISTICS)]
    labelled = labels.select("doc_id", "quality").where("quality in (0, 1)")
    products = [F.sum(x[i] * x[j]) for i in range(STATISTICS) for j in range(i + 1)]
    rows = (
        vectors.join(labelled, "doc_id")
        .groupBy("quality")
        .agg(F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("sums"), F.array(*products).alias("products"))
        .collect()
    )
    counts = {r["quality"]: r["n"] for r in rows}
    total = sum(counts.values())
    share = (counts.get(1, 0) + 1) / (total + 2)
    if min(counts.get(0, 0), counts.get(1, 0)) < 2:
        return QualityModel(None, None, share)
    means, scatter = {}, {}
    for r in rows:
        means[r["quality"]] = np.array(r["sums"]) / r["n"]
        second = np.zeros((STATISTICS, STATISTICS))
        second[np.tril_indices(STATISTICS)] = r["products"]
        second += np.tril(second, -1).T
        scatter[r["quality"]] = second - r["n"] * np.outer(means[r["quality"]], means[r["quality"]])
    shared = sum(scatter.values()) / total + 1e-4 * np.eye(STATISTICS)
    classes = {}
    for k, n in counts.items():
        own = (scatter[k] + STATISTICS * shared) / (n + STATISTICS)
        covariance = (
            (1 - SHARED_WEIGHT - DIAGONAL_WEIGHT) * own
            + SHARED_WEIGHT * shared
            + DIAGONAL_WEIGHT * np.diag(np.diag(shared))
        )
        factor = np.linalg.inv(np.linalg.cholesky(covariance))
        classes[k] = Gaussian(means[k], factor, float(np.log(n / total)))
    return QualityModel(classes[1], classes[0], share)


def vectors(docs: DataFrame) -> DataFrame:
    """(doc_id, x) of every document."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = statistics(batch["text"].to_pylist())
        offsets = np.arange(len(x) + 1, dtype=np.int32) * STATISTICS
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.ravel()))
        return pa.RecordBatch.from_arrays([batch["doc_id"], lists], names=["doc_id", "x"])

    return map_batches(ids_and_texts(docs), measure, "doc_id long, x array<double>")


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score, predicted.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts get the score of an empty text.  Without labels of both classes
    every score is the share of good labels.
    """
    measured = staged(vectors(docs), "statistics")
    model = fit(measured.where(~held_out(F.col("doc_id"))), labels)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = batch["x"].flatten().to_numpy().reshape(-1, STATISTICS)
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(x))], names=["doc_id", "score"])

    return map_batches(measured, score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs``, with all their columns, that the classifier accepts."""
    model = fit(staged(vectors(docs), "statistics").where(~held_out(F.col("doc_id"))), labels)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [(text or "").encode() for text in batch["text"].to_pylist()]
        return batch.filter(pa.array(model.scores(statistics(texts)) >= ACCEPTED))

    return map_batches(docs, keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of every document of ``documents``, learnt from ``labels``."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
