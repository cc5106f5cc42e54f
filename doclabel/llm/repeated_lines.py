"""Removal of repeated passages by winnowing over word hashes.

Every run of 50 words that an earlier document, or an earlier place of the same one,
holds is deleted from the later place, wherever in a sentence it begins or ends.

Of the hashes of 20 consecutive words within a run of 50, the smallest is the run's
fingerprint, so equal runs have equal fingerprints.  Neighbouring runs mostly share
theirs; together they form a zone, the unit of comparison.  A zone that occurred
before is deleted as a whole.  Zones that agree in their fingerprint only, which is
where a repeated passage begins or ends, are compared run by run, and only at the
first place of each zone.  What a document repeats of itself is found where its text is
read, so only the first place of anything in a document is shuffled.  Whole copies of an earlier document are found by the
text's hash and need no fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.llm import words as W
from doclabel.llm.stages import map_batches, possible_matches, split_by_matches, staged, without
from doclabel.sources.tables import read_table

RUN_WORDS = 50
FINGERPRINT_WORDS = 20
_LINE_ENDS = np.zeros(256, dtype=bool)
_LINE_ENDS[[10, 13]] = True
_SENTENCE_ENDS = np.zeros(256, dtype=bool)
_SENTENCE_ENDS[[ord(c) for c in ".!?"]] = True


class Passages:
    """Hashes of any consecutive words of a block."""

    def __init__(self, block: W.Words):
        self.block = block
        power, self.inverse = W._power_tables(len(block.hashes) + 1)
        self.running = np.zeros(len(block.hashes) + 1, dtype=np.uint64)
        np.cumsum(block.hashes * power[: len(block.hashes)], out=self.running[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return W.mix((self.running[end] - self.running[start]) * self.inverse[start])

    def zones(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(fingerprint, first word, end) of the zones of all texts."""
        n = len(self.block.hashes) - RUN_WORDS + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        line = np.arange(n + RUN_WORDS - FINGERPRINT_WORDS)
        value = self.hashes(line, line + FINGERPRINT_WORDS)
        # least[i]: leftmost place of the smallest value among ``width`` from i on.
        least, width, wanted = line, 1, RUN_WORDS - FINGERPRINT_WORDS + 1
        while width < wanted:
            step = min(width, wanted - width)
            left, right = least[:-step], least[step:]
            least, width = np.where(value[right] < value[left], right, left), width + step
        run = np.flatnonzero(self.block.text[:n] == self.block.text[RUN_WORDS - 1 :])
        least = least[run]
        edge = np.flatnonzero(np.diff(least, prepend=-1))
        last = np.append(edge[1:], len(run)) - 1 if len(run) else edge
        return value[least[edge]], run[edge], run[last] + RUN_WORDS


def _own_repeats(text: np.ndarray, key: np.ndarray, start: np.ndarray, end: np.ndarray):
    """(whether each place is the first of its ``key`` in its text, (text, start, end) of the words that the others cover).

    Places are counted over all texts.  The first run of RUN_WORDS words stays.
    """
    order = np.lexsort((start, key, text))
    again = np.zeros(len(order), dtype=bool)
    again[1:] = (np.diff(text[order]) == 0) & (key[order][1:] == key[order][:-1])
    origin = start[order][np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))]
    later = order[again]
    first = np.ones(len(order), dtype=bool)
    first[later] = False
    text, start, end = text[later], np.maximum(start[later], origin[again] + RUN_WORDS), end[later]
    order = np.lexsort((start, text))
    text, start, reach = text[order], start[order], np.maximum.accumulate(end[order])
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = (np.diff(text) != 0) | (start[1:] > reach[:-1])
    closes = np.append(opens[1:], True)[: len(opens)]
    return first, (text[opens], start[opens], reach[closes])


def _lists(counts: list[np.ndarray], columns: list[tuple]) -> list[pa.ListArray]:
    """One list column for each of ``columns``, which are given block by block; ``counts`` are the lists' sizes."""
    offsets = pa.array(np.concatenate(([0], np.cumsum(np.concatenate(counts)))).astype(np.int32))
    values = [np.concatenate(c) for c in zip(*columns)]
    values = [v.view(np.int64) if v.dtype == np.uint64 else v.astype(np.int32) for v in values]
    return [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in values]


def _zones(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Number of words, distinct zones and own repeats of each document; places are counted in words."""
    n_words, sizes, columns, own_sizes, own = [], [], [], [], []
    for block in W.scan(batch["text"].to_pylist(), lower=False):
        passages = Passages(block)
        prints, start, end = passages.zones()
        text, zones = block.text[start], passages.hashes(start, end)
        first, (again, again_start, again_end) = _own_repeats(text, zones, start, end)
        n_words.append(np.diff(block.offsets))
        own_sizes.append(np.bincount(again, minlength=block.n_texts))
        own.append((again_start - block.offsets[again], again_end - block.offsets[again]))
        text = text[first]
        sizes.append(np.bincount(text, minlength=block.n_texts))
        columns.append((prints[first], zones[first], start[first] - block.offsets[text], end[first] - block.offsets[text]))
    return pa.RecordBatch.from_arrays(
        [
            batch["doc_id"],
            batch["version"],
            pa.array(np.concatenate(n_words).astype(np.int64)),
            *_lists(sizes, columns),
            *_lists(own_sizes, own),
        ],
        names=["doc_id", "version", "n_words", "print", "zone", "from", "to", "own_from", "own_to"],
    )


def _runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Hash and first place of every run of RUN_WORDS words in the listed zones; own repeats have no hash."""
    listed, found = batch["zones"].to_pylist(), []
    for block in W.scan(batch["text"].to_pylist(), lower=False):
        passages = Passages(block)
        starts = [
            block.offsets[k] + np.arange(z["from"], z["to"] - RUN_WORDS + 1)
            for k in range(block.n_texts)
            for z in listed[block.first + k]
        ]
        start = np.concatenate(starts)
        text, end = block.text[start], start + RUN_WORDS
        run = passages.hashes(start, end)
        first, own = _own_repeats(text, run, start, end)
        for (text, start, end), run, known in (
            ((text[first], start[first], end[first]), run[first], True),
            (own, np.zeros(len(own[0]), np.uint64), False),
        ):
            begin = block.offsets[text]
            found.append((block.first + text, start - begin, end - begin, run, np.full(len(text), not known)))
    row, start, end, run, own = (np.concatenate(c) for c in zip(*found))
    ids = batch.select(["doc_id", "version"]).take(pa.array(row))
    places = [pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(run.view(np.int64), mask=own)]
    return pa.RecordBatch.from_arrays([*ids.columns, *places], names=["doc_id", "version", "from", "to", "run"])


def _delete(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cut the listed runs of words out of each text."""
    texts, out, removed = batch["text"].to_pylist(), [], []
    runs = batch["runs"].to_pylist()
    for block in W.scan([text if found else b"" for text, found in zip(texts, runs)], lower=False):
        raw = np.frombuffer(block.data, dtype=np.uint8)
        breaks = np.concatenate(([0], np.cumsum(_LINE_ENDS[raw])))
        for k in range(block.n_texts):
            text = texts[block.first + k]
            if not runs[block.first + k]:
                out.append(text)
                removed.append(0)
                continue
            a, b = block.offsets[k : k + 2]
            drop = np.zeros(b - a + 1, dtype=np.int64)
            for run in runs[block.first + k]:
                drop[run["from"]] += 1
                drop[run["to"]] -= 1
            keep = np.cumsum(drop)[:-1] == 0
            # A word goes with the space behind it, the first one also with that before it.
            starts = np.append(block.starts[a:b] - block.text_starts[k], len(text))
            starts[0] = 0
            edges = np.flatnonzero(np.diff(np.concatenate(([False], keep, [False])).astype(np.int8)))
            out.append(b"".join(text[starts[x] : starts[y]] for x, y in zip(edges[::2], edges[1::2])))
            ends, nexts = block.ends[a : b - 1], block.starts[a + 1 : b]
            new = _SENTENCE_ENDS[raw[ends - 1]] | (breaks[nexts] > breaks[ends])
            removed.append(len(np.unique(np.concatenate(([0], np.cumsum(new)))[~keep])))
    return pa.RecordBatch.from_arrays(
        [batch["row"], pa.array(out, pa.binary()), pa.array(removed, pa.int64())],
        names=["row", "text", "removed_lines"],
    )


def _later(places: DataFrame, first: DataFrame, keys: list[str]) -> DataFrame:
    """(doc_id, version, from, to) of ``places`` that are not the ``first`` of their keys.

    Where a place overlaps the first one, as in a text that repeats one word, the
    first run of RUN_WORDS words stays.
    """
    same = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    start = F.when(same, F.greatest("from", F.col("first.from") + RUN_WORDS)).otherwise(F.col("from"))
    return (
        places.join(first, keys)
        .where(F.struct("doc_id", "version", "from") != F.col("first"))
        .select("doc_id", "version", start.cast("int").alias("from"), "to")
    )


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, version, runs): runs of words to delete; version is the text's hash."""
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("version"),
        F.col("text").cast("binary").alias("text"),
    )
    zones = staged(
        map_batches(
            texts,
            _zones,
            "doc_id long, version long, n_words long, print array<long>, zone array<long>, from array<int>, to array<int>, "
            "own_from array<int>, own_to array<int>",
        )
        .where(F.col("n_words") >= RUN_WORDS)
        .withColumn("key", F.xxhash64("doc_id", "version")),
        "zones",
    )
    # Whole copies: all words go.
    texts_once = zones.groupBy("version").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    texts_once = texts_once.where("first_id < last_id").select("version", "first_id")
    copies = (
        zones.select("doc_id", "version", "key", F.col("n_words").cast("int").alias("to"))
        .join(texts_once, "version")
        .where("doc_id > first_id")
        .select("doc_id", "version", F.lit(0).alias("from"), "to", "key")
    )
    copies = staged(copies, "copies")
    zones = without(zones, "key", copies.select(F.col("key").alias("copy_key")))

    own = zones.select("doc_id", "version", F.explode(F.arrays_zip("own_from", "own_to")).alias("o"))
    own = own.select("doc_id", "version", F.col("o.own_from").alias("from"), F.col("o.own_to").alias("to"))

    repeated = zones.select(F.explode("print").alias("print")).groupBy("print").agg(F.count("*").alias("n"))
    repeated = staged(repeated.where("n > 1").select("print"), "repeated-fingerprints")
    zones = zones.select("doc_id", "version", F.explode(F.arrays_zip("print", "zone", "from", "to")).alias("z"))
    zones = zones.select("doc_id", "version", "z.*")
    zones = staged(possible_matches(zones, "print", repeated, "print").join(repeated, "print", "left_semi"), "repeated-zones")
    place = F.struct("doc_id", "version", "from")
    size = F.min(F.col("to") - F.col("from"))
    first = zones.groupBy("print", "zone").agg(F.min(place).alias("first"), size.alias("size"), F.count("*").alias("n"))
    first = staged(first, "first-zones")
    whole = _later(zones, first.where("n > 1").select("print", "zone", "first"), ["print", "zone"])

    unlike = first.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print")
    edges = first.join(unlike, "print", "left_semi").select("first.*", (F.col("first.from") + F.col("size")).alias("to"))
    edges = edges.groupBy("doc_id", "version").agg(F.collect_set(F.struct("from", "to")).alias("zones"))
    edges = staged(edges, "edges")
    runs = map_batches(
        possible_matches(texts, "doc_id", edges, "doc_id").join(edges, ["doc_id", "version"]),
        _runs,
        "doc_id long, version long, from int, to int, run long",
    )
    runs = staged(runs, "edge-runs")
    own = own.unionByName(runs.where("run is null").drop("run"))
    runs = runs.where("run is not null")
    first = runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = staged(first, "first-runs")
    runs = possible_matches(runs, "run", first, "run")
    found = whole.unionByName(_later(runs, first, ["run"])).unionByName(copies.drop("key")).unionByName(own)
    return staged(found.groupBy("doc_id", "version").agg(F.collect_set(F.struct("from", "to")).alias("runs")), "runs")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later repeats of passages cut out of ``text``, and ``removed_lines``.

    ``removed_lines`` counts the lines and sentences that lost words.
    All rows and columns stay.  Null and empty texts, and rows without a
    ``doc_id``, stay as they are; rows that agree in ``doc_id`` and text count as one
    document.  A text that repeats earlier ones throughout becomes empty.  An
    earlier column ``removed_lines`` is replaced.
    """
    runs = repeated_runs(docs)
    docs = docs.drop("removed_lines")
    columns = [c for c in docs.columns if c != "text"]
    # Only texts that may have runs are shuffled, once.
    untouched, touched = split_by_matches(docs, "doc_id", runs, "doc_id")
    untouched = untouched.withColumn("removed_lines", F.lit(0).cast("long"))
    touched = touched.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.struct(*columns).alias("row"),
        F.col("text").cast("binary").alias("text"),
    )
    row = touched.schema["row"].dataType.simpleString()
    cut = map_batches(
        touched.join(runs, ["doc_id", "version"], "left").select("row", "text", "runs"),
        _delete,
        f"row {row}, text binary, removed_lines long",
    )
    cut = cut.select("row.*", F.col("text").cast("string").alias("text"), "removed_lines")
    return untouched.unionByName(cut)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` without passages that earlier ones hold."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text"))
