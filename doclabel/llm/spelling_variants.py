"""Words that are one slip of the pen apart, and the usual form of each.

The counted vocabulary is a finite-state acceptor.  Composed with a transducer that
makes exactly one edit (a character inserted, deleted or replaced) and with itself
again, it accepts just the pairs of words that are one edit apart.

The composition is dealt out by its initial states.  Two words one edit apart agree in
their first or in their last half, so a task holds only words of about one length with
a half in common: it builds the minimised acceptors of what remains of them, walks
both in step and branches off where the edit is made.  No task needs the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.llm.stages import staged

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# How many times as frequent a near word must be to be the usual form.
DOMINANCE = 5
_PAIRS = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
_PAIRS_PER_BATCH = 50_000


class Acceptors:
    """Minimised acceptors of words of equal length, which share their equal states."""

    def __init__(self) -> None:
        self.edges: list[dict[str, int]] = []
        self._states: dict[tuple, int] = {}

    def _state(self, edges: dict[str, int]) -> int:
        state = self._states.setdefault(tuple(edges.items()), len(self.edges))
        if state == len(self.edges):
            self.edges.append(edges)
        return state

    def build(self, words: list[str]) -> int:
        """Initial state of the acceptor of ``words``, which are sorted and of one length."""
        open_states: list[dict[str, int]] = [{}]
        previous = ""
        for word in [*words, ""]:
            shared = len(commonprefix((previous, word)))
            for letter in reversed(previous[shared:]):
                state = self._state(open_states.pop())
                open_states[-1][letter] = state
            open_states += [{} for _ in word[shared:]]
            previous = word
        return self._state(open_states[0])

    def common(self, left: int, right: int, but: str = "") -> list[str]:
        """Strings accepted from both states, without those that begin with ``but``."""
        found, stack = [], [(left, right, "")]
        while stack:
            left, right, read = stack.pop()
            edges, others = self.edges[left], self.edges[right]
            if not edges:
                found.append(read)
            for letter in edges.keys() & others.keys():
                if read or letter != but:
                    stack.append((edges[letter], others[letter], read + letter))
        return found

    def replaced(self, start: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that differ in one character."""
        edits: dict[int, list[tuple[str, str]]] = {}
        stack = [(start, "")]
        while stack:
            state, read = stack.pop()
            edges = self.edges[state]
            if state not in edits:
                letters = list(edges)
                edits[state] = [
                    (a + rest, b + rest)
                    for k, a in enumerate(letters)
                    for b in letters[k + 1 :]
                    for rest in self.common(edges[a], edges[b])
                ]
            for left, right in edits[state]:
                yield read + left, read + right
            stack += [(after, read + letter) for letter, after in edges.items()]

    def deleted(self, longer: int, shorter: int) -> Iterator[tuple[str, str]]:
        """Pairs of a word accepted from ``longer`` and one from ``shorter`` that lacks one of its characters."""
        stack = [(longer, shorter, "")]
        while stack:
            longer, shorter, read = stack.pop()
            edges, others = self.edges[longer], self.edges[shorter]
            for letter, after in edges.items():
                # Of several equal characters in a row, the last one is deleted.
                for rest in self.common(after, shorter, but=letter):
                    yield read + letter + rest, read + rest
                if letter in others:
                    stack.append((after, others[letter], read + letter))


def _near_pairs(length: int, ends_alike: bool, half: str, words: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart, the shorter of them ``length`` long, among words that share ``half``."""
    size = len(half)
    cut = (lambda w: w[:-size]) if ends_alike else (lambda w: w[size:])
    acceptors = Acceptors()
    shorter = [cut(w) for w in words if len(w) == length]
    longer = [cut(w) for w in words if len(w) > length]
    if not shorter:
        return
    start = acceptors.build(shorter)
    pairs = [acceptors.replaced(start)] if len(shorter) > 1 else []
    if longer:
        pairs.append(acceptors.deleted(acceptors.build(longer), start))
    for found in pairs:
        for a, b in found:
            if not ends_alike:
                yield half + a, half + b
            elif a[:size] != b[:size]:  # else found with the words that begin alike
                yield a + half, b + half


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words in rows sorted by length, ends_alike, half and word."""
    out: list[tuple[str, str, int]] = []
    group, counts = None, {}

    def close() -> None:
        if len(counts) > 1:
            for a, b in _near_pairs(*group, list(counts)):
                out.append((a, b, counts[b]))
                out.append((b, a, counts[a]))

    def batch() -> pa.RecordBatch:
        columns = zip(*out) if out else ([], [], [])
        arrays = [pa.array(c, t) for c, t in zip(columns, _PAIRS.types)]
        out.clear()
        return pa.RecordBatch.from_arrays(arrays, schema=_PAIRS)

    for rows in batches:
        for *key, word, n in zip(*(c.to_pylist() for c in rows.columns)):
            if key != group:
                close()
                group, counts = key, {}
                if len(out) > _PAIRS_PER_BATCH:
                    yield batch()
            counts[word] = n
    close()
    yield batch()


def near_words(vocabulary: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(word, near, near_n) for all words of ``vocabulary`` (word, n) one edit apart, in both directions."""
    # A word meets others of its length, and as the longer one those a character shorter.
    size = F.length("word")
    lengths = F.filter(F.array(size, size - 1), lambda n: n >= max(2, least_length))
    rows = vocabulary.select("word", "n", F.explode(lengths).alias("length"))
    rows = rows.select("word", "n", "length", F.explode(F.array(F.lit(False), F.lit(True))).alias("ends_alike"))
    half = F.expr("if(ends_alike, right(word, length div 2), left(word, length div 2))")
    keys = ["length", "ends_alike", "half"]
    rows = rows.withColumn("half", half).select(*keys, "word", "n")
    return rows.repartition(*keys).sortWithinPartitions(*keys, "word").mapInArrow(_compose, "word string, near string, near_n long")


def word_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of letters in ``docs`` (doc_id, text), A to Z lower-cased.

    Null and empty texts have no rows.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", capitals, capitals.lower()), F.lit(f"[{LETTERS}]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def spelling_variants(
    occurrences: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, dominance: int = DOMINANCE
) -> DataFrame:
    """Words with their near words and usual forms: word, n, n_near, form, form_n, root.

    ``occurrences`` has a row for each occurrence of a ``word``; other columns and null
    words are ignored.  Words of fewer than ``least_length`` characters or ``least_count``
    occurrences take no part.  ``n_near`` counts the words one edit apart.  ``form`` is the
    most frequent of them (of equally frequent ones the first in code-point order) if it is
    at least ``dominance`` times as frequent, else null; ``root`` is where following the
    forms from word to word ends.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2, so that forms never lead back")
    counted = occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = staged(counted.where(F.col("n") >= least_count), "vocabulary")
    near = near_words(vocabulary, least_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    usual = F.col("best.less") <= -dominance * F.col("n")
    words = vocabulary.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    words = staged(words, "forms")
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts multiply from form to form, which bounds the steps; each round doubles those taken.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = max(1.0, math.log(most, dominance))
    for _ in range(math.ceil(math.log2(steps)) + 1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots = staged(roots, "roots")
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
