"""Benchmark questions in documents, found also with other numbers, names or units.

Texts become templates: a number is replaced by a placeholder, and so are a run of
capitalised words inside a sentence (a name) and a measuring unit after a number.
Windows of five template tokens of the documents are hash-joined with those of the
benchmark.  Where document and item line up, each placeholder's content must be the
item's own or the one that mostly stands for it there; windows with another content
do not count.  An item is reported for a document that holds three quarters of the
item's distinct windows.  Items too short for a window are found by their whole word
sequence, literally.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.llm import words as W
from doclabel.llm.stages import ids_and_texts, map_batches, staged
from doclabel.sources.tables import read_table

WINDOW = W.SHINGLE_WORDS
SIMILARITY = 0.75
# Items of fewer words, such as a bare "yes", stand in texts that never saw the benchmark.
LEAST_WORDS = 3
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons pound "
    "pounds ounce ounces ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day "
    "days week weeks month months year years percent dollar dollars euro euros cent cents degree degrees kmh mph"
)
# Bits of the filter on window hashes that every task holds.
FILTER_BITS = 1 << 23
# Letters, digits and bytes of other alphabets stay; all else separates tokens.
_TOKEN_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_STOPS = np.zeros(256, dtype=bool)
_STOPS[[ord(c) for c in ".!?:;\n\r"]] = True
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))


def _templates(block: W.Words, originals: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, token hash, hash of a placeholder's content or 0) of every template token."""
    raw = np.frombuffer(b"\n" + b"\n".join(originals) + b"\n", dtype=np.uint8)
    if not len(block.hashes):
        return block.text, block.hashes, block.hashes
    first = raw[block.starts]
    stops = np.concatenate(([0], np.cumsum(_STOPS[raw])))
    inside = np.zeros(len(first), dtype=bool)
    inside[1:] = (block.text[1:] == block.text[:-1]) & (stops[block.starts[1:]] == stops[block.ends[:-1]])
    number = (first >= 48) & (first <= 57)
    units = next(W.scan([UNITS.encode()])).hashes
    unit = np.zeros(len(first), dtype=bool)
    unit[1:] = number[:-1] & inside[1:] & np.isin(block.hashes[1:], units)
    name = inside & (first >= 65) & (first <= 90) & ~unit
    kind = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, np.uint64(0))))
    start = np.ones(len(kind), dtype=bool)
    start[1:] = (kind[1:] == 0) | (kind[1:] != kind[:-1]) | ~inside[1:]
    at = np.flatnonzero(start)
    content = np.where(kind[at] > 0, np.add.reduceat(block.hashes, at), np.uint64(0))
    return block.text[at], np.where(kind[at] > 0, W.mix(kind[at]), block.hashes[at]), content


def _whole_sequences(block: W.Words, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the word sequence of texts with ``sizes`` template tokens that are too short for a window."""
    n_words = np.diff(block.offsets)
    short = np.flatnonzero((sizes < WINDOW) & (n_words >= LEAST_WORDS))
    return short, W.SpanHashes(block.hashes).of(block.offsets[short], block.offsets[short + 1])


def _template_windows(
    texts: DataFrame, key: str, wanted: np.ndarray | None = None, lengths: tuple[int, ...] = ()
) -> DataFrame:
    """(key, place, window, contents, n_words) of every whole window, or of those in the filter ``wanted``.

    Without a filter, a text too short for a window has its whole word sequence as one, and
    ``n_words`` is its length (else 0).  With a filter, all sequences of ``lengths`` words are tried.
    """

    def held(windows: np.ndarray) -> np.ndarray:
        bit = windows & np.uint64(FILTER_BITS - 1)
        return (wanted[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)) > 0

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        originals, found = batch["text"].to_pylist(), []
        for block in W.scan([t.translate(_TOKEN_BYTES) for t in originals]):
            text, tokens, content = _templates(block, originals[block.first : block.first + block.n_texts])
            windows, whole = W.windows(tokens, text, WINDOW)
            if wanted is not None:
                whole &= held(windows)
            at = np.flatnonzero(whole)
            begin = np.searchsorted(text, text[at])
            slots = content[at[:, None] + np.arange(WINDOW)].view(np.int64)
            found.append((text[at] + block.first, at - begin, windows[at].view(np.int64), slots, np.zeros(len(at), np.int64)))
            if wanted is None:
                row, sequence = _whole_sequences(block, np.bincount(text, minlength=block.n_texts))
                sequences = [(row, np.zeros(len(row), np.int64), sequence, np.diff(block.offsets)[row])]
            else:
                sequences, spans = [], W.SpanHashes(block.hashes)
                for n in lengths:
                    start = np.arange(max(0, len(block.hashes) - n + 1))
                    start = start[block.text[start] == block.text[start + n - 1]]
                    sequence = spans.of(start, start + n)
                    start, sequence = start[held(sequence)], sequence[held(sequence)]
                    row = block.text[start]
                    sequences.append((row, start - block.offsets[row], sequence, np.full(len(row), n)))
            for row, place, sequence, n in sequences:
                nothing = np.zeros((len(row), WINDOW), dtype=np.int64)
                found.append((row + block.first, place, sequence.view(np.int64), nothing, n))
        row, place, windows, slots, n_words = (np.concatenate(c) for c in zip(*found))
        offsets = np.arange(len(row) + 1, dtype=np.int32) * WINDOW
        return pa.RecordBatch.from_arrays(
            [
                batch[key].take(pa.array(row)),
                pa.array(place.astype(np.int32)),
                pa.array(windows),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(slots.ravel())),
                pa.array(n_words.astype(np.int32)),
            ],
            names=[key, "place", "window", "contents", "n_words"],
        )

    return map_batches(texts, cut, f"{key} long, place int, window long, contents array<long>, n_words int")


def _filter(windows: DataFrame) -> np.ndarray:
    """Bitmap of fixed size with the low bits of every window hash."""
    bit = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (
        windows.select(F.shiftright(bit, 6).alias("word"), bit.bitwiseAND(F.lit(63)).cast("int").alias("place"))
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, place))").alias("bits"))
        .toPandas()
    )
    out = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    out[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return out


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, matched, windows, similarity) of each benchmark item a document holds.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Null and empty texts, items of fewer than
    three words and rows without an id match nothing.  Rows that repeat an
    id count as one text.  Only contaminated documents have rows.
    """
    items = ids_and_texts(benchmark.select(F.col("item_id").alias("doc_id"), "text"))
    items = items.where("doc_id is not null").withColumnRenamed("doc_id", "item_id")
    items = staged(_template_windows(items, "item_id"), "benchmark-windows")
    texts = ids_and_texts(docs).where("doc_id is not null")
    # Lengths of the short items: few, as templates of four tokens are seldom long.
    lengths = tuple(r["n_words"] for r in items.where("n_words > 0").select("n_words").distinct().collect())
    hits = _template_windows(texts, "doc_id", _filter(items), lengths)
    items_renamed = items.select(
        "item_id", "window", "n_words", F.col("place").alias("item_place"), F.col("contents").alias("item_contents")
    )
    aligned = (
        hits.join(items_renamed, ["window", "n_words"])
        .withColumn("shift", F.col("place") - F.col("item_place"))
        .withColumn("slots", F.expr("filter(arrays_zip(item_contents, contents), s -> s.item_contents != 0)"))
        .groupBy("doc_id", "item_id", "shift")
        .agg(F.collect_set(F.struct("item_place", "window", "slots")).alias("found"))
        .withColumn("slots", F.expr("flatten(found.slots)"))
        .withColumn("votes", F.expr("transform(array_distinct(slots), s -> struct(s, size(filter(slots, x -> x = s)) AS n))"))
    )
    # What most windows put in the place of a content of the item.
    usual = F.expr(
        "filter(votes, v -> not exists(votes, o -> o.s.item_contents = v.s.item_contents"
        " and (o.n > v.n or o.n = v.n and o.s.contents < v.s.contents))).s"
    )
    agreeing = F.expr(
        "filter(found, w -> forall(w.slots, s -> s.item_contents = s.contents or array_contains(usual, s))).window"
    )
    totals = items.groupBy("item_id").agg(F.count_distinct("window").alias("windows"))
    return (
        aligned.withColumn("usual", usual)
        .select("doc_id", "item_id", agreeing.alias("agreeing"))
        .groupBy("doc_id", "item_id")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("agreeing")))).cast("long").alias("matched"))
        .join(totals, "item_id")
        .withColumn("similarity", F.col("matched") / F.col("windows"))
        .where(F.col("similarity") >= similarity)
        .select("doc_id", "item_id", "matched", "windows", "similarity")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` held by documents of ``documents``."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
