"""Log-bilinear language model trained by noise-contrastive estimation.

Words fall into classes: each frequent word has one of its own, other words share
one by their ending, and the end of a text is a class too.  The model predicts the
class of a token from the one before it by the product of two learnt vectors and a
bias.  It is trained on the class pairs of the whole training text, so counted that
their number is bounded by the classes.  Inside a class, words share its probability
by their counts; one unseen word counts as well, so that probabilities add up to one.

Word counts are kept by 64-bit hash.  Scoring looks up frequent words in memory and
joins only the rare ones with the count table.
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

FREQUENT = 400
ENDINGS = 111
CLASSES = FREQUENT + ENDINGS + 1
END = CLASSES - 1
# Frequent words whose counts every task holds.
KNOWN_WORDS = 200_000
DIMENSIONS = 32
NOISE = 10
STEPS = 400
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[48:58] = _LETTER[128:] = True


def _endings(block: W.Words) -> np.ndarray:
    """Class of each word by its last two letters and whether a mark follows them."""
    raw = np.frombuffer(block.data.lower(), dtype=np.uint8).astype(np.uint64)
    last = block.ends - 1
    marked = ~_LETTER[raw[last].astype(np.int64)]
    last = np.where(marked & (last > block.starts), last - 1, last)
    before = np.maximum(last - 1, block.starts)
    key = raw[last] << np.uint64(16) | raw[before] << np.uint64(8) | marked.astype(np.uint64)
    return (W.mix(key) % np.uint64(ENDINGS)).astype(np.int64) + FREQUENT


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in the sorted ``keys``, whether it is there) of each wanted value."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return at, keys[at] == wanted


def _tokens(block: W.Words, frequent: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, class) of all words with an end after each text."""
    at, found = _lookup(frequent, block.hashes)
    classes = np.where(found, place[at] if len(place) else 0, _endings(block))
    out = np.full(len(classes) + block.n_texts, END)
    text = np.repeat(np.arange(block.n_texts), np.diff(block.offsets) + 1)
    out[np.arange(len(classes)) + block.text] = classes
    return text, out


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n): occurrences of every word, by hash."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(block.hashes, _endings(block)) for block in W.scan(batch["text"].to_pylist())]
        hashes, endings = (np.concatenate(c) for c in zip(*found))
        words, first, n = np.unique(hashes, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(endings[first]), pa.array(n)], names=["word", "ending", "n"]
        )

    counted = map_batches(texts, count, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _class_pairs(texts: DataFrame, frequent: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How often each class follows each, over all texts."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        total = np.zeros(CLASSES * CLASSES, dtype=np.int64)
        for block in W.scan(batch["text"].to_pylist()):
            _, classes = _tokens(block, frequent, place)
            before = np.concatenate(([END], classes[:-1]))
            total += np.bincount(before * CLASSES + classes, minlength=len(total))
        pair = np.flatnonzero(total)
        return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    rows = map_batches(texts, count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[rows["pair"].to_numpy(dtype=np.int64)] = rows["n"]
    return pairs.reshape(CLASSES, CLASSES)


def train(pairs: np.ndarray) -> np.ndarray:
    """Normalised log-probabilities (class before x class) learnt from pair counts.

    Each observed pair is told from ``NOISE`` pairs whose second class is drawn by
    frequency; the expected loss over all pairs is minimised with Adam.
    """
    total = pairs.sum()
    noise = (pairs.sum(axis=0) + 0.5) / (total + 0.5 * CLASSES)
    contexts = pairs.sum(axis=1, keepdims=True) / max(total, 1)
    data, expected_noise = pairs / max(total, 1), NOISE * contexts * noise
    random = np.random.default_rng(3)
    weights = [
        random.normal(0, 0.1, (CLASSES, DIMENSIONS)), random.normal(0, 0.1, (CLASSES, DIMENSIONS)), np.log(noise)
    ]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, STEPS + 1):
        context, target, bias = weights
        real = 1 / (1 + np.exp(np.log(NOISE * noise) - context @ target.T - bias))
        slope = data * (1 - real) - expected_noise * real
        gradients = [slope @ target, slope.T @ context, slope.sum(axis=0)]
        rate = 0.05 * (1 - step / (STEPS + 1))
        for w, g, (mean, square) in zip(weights, gradients, moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    context, target, bias = weights
    scores = context @ target.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


@dataclass
class Model:
    """Bounded part of the model that every task holds."""

    frequent: np.ndarray  # sorted hashes of words with a class of their own
    place: np.ndarray  # their classes
    known: np.ndarray  # sorted hashes of the most frequent words
    counts: np.ndarray  # their counts
    log_classes: np.ndarray  # log10 probability of a class after another
    log_masses: np.ndarray  # log10 of the counts that share a class
    end_count: int
    log_total: float  # log10 of the base model's denominator


def score_texts(docs: DataFrame, learns: Column, held_out: Column) -> DataFrame:
    """Score every row of ``docs`` with a model learnt from the rows where ``learns`` holds.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text is one end token.  Repeated rows are learnt and scored each.  With no
    training text, no token is known and the model is near uniform.
    """
    training = ids_and_texts(docs.where(learns))
    vocabulary = staged(word_counts(training), "word-counts")
    n_texts = training.count()
    sizes = vocabulary.agg(F.count("*").alias("v"), F.sum("n").alias("n")).first()
    tokens, distinct = (sizes["n"] or 0) + n_texts, sizes["v"] + (n_texts > 0)

    top = vocabulary.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toPandas()
    known = top["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(known)
    frequent = np.argsort(known[:FREQUENT])
    words = known[:FREQUENT][frequent]
    pairs = _class_pairs(training, words, frequent)
    own = [int(w) for w in known[:FREQUENT].view(np.int64)]
    masses = np.ones(CLASSES)
    rest = vocabulary.where(~F.col("word").isin(own)) if own else vocabulary
    for row in rest.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("mass")).collect():
        masses[row["ending"]] += row["mass"]
    model = Model(
        words, frequent, known[order], top["n"].to_numpy(dtype=np.int64)[order], train(pairs) / np.log(10),
        np.log10(masses), n_texts, float(np.log10(tokens + distinct + 1)),
    )

    scored = map_batches(
        ids_and_texts(docs),
        lambda batch: _score(batch, model),
        "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>",
    )
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rare = (
        rare.join(vocabulary.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def _score(batch: pa.RecordBatch, model: Model) -> pa.RecordBatch:
    """Scores without the counts of rare words, and those words."""
    columns: list[list[np.ndarray]] = [[], [], [], [], []]
    rare_words, rare_sizes = [], []
    for block in W.scan(batch["text"].to_pylist()):
        n = block.n_texts
        text, classes = _tokens(block, model.frequent, model.place)
        before = np.concatenate(([END], classes[:-1]))
        at, found = _lookup(model.known, block.hashes)
        counts = np.where(found, model.counts[at] if len(model.counts) else 0, 0)
        logs = np.log10(counts + 1.0)
        n_tokens = np.diff(block.offsets) + 1
        ends = np.log10(model.end_count + 1.0)
        shared = classes[np.arange(len(block.text)) + block.text] >= FREQUENT
        columns[0].append(n_tokens)
        columns[1].append(np.bincount(block.text[found], minlength=n) + (model.end_count > 0))
        columns[2].append(np.bincount(block.text, logs, n) + ends - n_tokens * model.log_total)
        inside = np.where(shared, logs - model.log_masses[classes[np.arange(len(block.text)) + block.text]], 0)
        columns[3].append(np.bincount(text, model.log_classes[before, classes], n) + np.bincount(block.text, inside, n))
        rare_words.append(block.hashes[~found].view(np.int64))
        rare_sizes.append(np.bincount(block.text[~found], minlength=n))
    offsets = np.concatenate(([0], np.cumsum(np.concatenate(rare_sizes)))).astype(np.int32)
    rare = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rare_words)))
    values = [pa.array(np.concatenate(c)) for c in columns[:4]]
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], *values, rare], names=["doc_id", "n_tokens", "n_known", "base", "score", "rare"]
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every document of ``documents``; a seventh of them is held out."""
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(read_table(spark, tables_dir, "documents"), ~apart, apart)
