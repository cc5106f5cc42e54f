"""Packing documents into fixed-length training sequences by linear grouping.

Documents become token pieces of at most a sequence's length.  How pieces are
combined depends on their lengths only, so the plan is made from the number of
pieces of each length (at most one row per possible length):

1. Large lengths, in order, form groups with about equally many pieces, and each
   group's length is rounded up to its largest.
2. Configurations (which groups share a sequence) are optimised for these few
   sizes: a linear program solved by column generation, whose columns come from a
   knapsack over the sequence length.
3. Actual pieces take the places of their group in the configurations.
4. Small pieces, and what rounding the program down left over, go by best fit,
   largest first, into the sequences with the least room that holds them.

The plan has runs: so many sequences in a row with the same lengths.  Pieces,
sorted by length, find their place in it by their position.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.llm.merging import encoder
from doclabel.llm.stages import ids_and_texts, map_batches, staged
from doclabel.llm.token_counts import vocabulary_path
from doclabel.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Lengths from this share of a sequence on count as large.
LARGE_SHARE = 0.12
GROUPS = 24
# Relative gain per sequence below which the program counts as solved.
TOLERANCE = 0.01


def _knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable combination of sizes that fits, and its counts."""
    rounds = capacity // int(sizes.min())
    best = np.zeros(capacity + 1)
    choices = []
    for _ in range(rounds):
        options = np.full((len(sizes), capacity + 1), -1.0)
        for k, size in enumerate(sizes):
            options[k, size:] = best[: capacity + 1 - size] + values[k]
        chosen = options.argmax(axis=0)
        after = options[chosen, np.arange(capacity + 1)]
        chosen = np.where(after > best + 1e-12, chosen, -1)
        after = np.maximum(after, best)
        choices.append(chosen)
        if not (chosen >= 0).any():
            break
        best = after
    counts, room = np.zeros(len(sizes), dtype=np.int64), capacity
    for chosen in reversed(choices):
        if chosen[room] >= 0:
            counts[chosen[room]] += 1
            room -= int(sizes[chosen[room]])
    return float(best[capacity]), counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Columns (counts per size) and how often to use each, covering ``demand`` with the fewest sequences.

    Solves the linear program by the revised simplex method with one
    basis column per size.
    """
    basis = np.diag(capacity // sizes).astype(float)
    use = demand / np.diag(basis)
    for _ in range(60 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, column = _knapsack(sizes, prices, capacity)
        if value <= 1 + TOLERANCE:
            break
        direction = np.linalg.solve(basis, column.astype(float))
        steps = np.where(direction > 1e-9, use / np.where(direction > 1e-9, direction, 1), np.inf)
        leaving = int(steps.argmin())
        use = np.maximum(use - steps[leaving] * direction, 0)
        use[leaving] = steps[leaving]
        basis[:, leaving] = column
    return [(basis[:, k].astype(np.int64), float(use[k])) for k in range(len(sizes))]


class _Stock:
    """Pieces left of each length, taken from the longest down."""

    def __init__(self, lengths: list[int], counts: list[int]):
        self.left = dict(zip(lengths, counts))
        self.order = sorted(n for n in self.left if self.left[n])

    def longest(self) -> int | None:
        while self.order and not self.left[self.order[-1]]:
            self.order.pop()
        return self.order[-1] if self.order else None


def plan(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> list[tuple[int, tuple[int, ...]]]:
    """Runs (number of sequences, lengths in each) that hold every piece of ``histogram`` once."""
    lengths = np.array(sorted(n for n, c in histogram.items() if c), dtype=np.int64)
    counts = np.array([histogram[int(n)] for n in lengths], dtype=np.int64)
    runs: list[tuple[int, tuple[int, ...]]] = []
    left = dict(zip(lengths.tolist(), counts.tolist()))
    large = (lengths >= LARGE_SHARE * capacity) & (lengths < capacity)
    if large.any():
        share = -(-int(counts[large].sum()) // groups)
        group = (np.cumsum(counts[large]) - 1) // share
        _, group = np.unique(group, return_inverse=True)
        sizes = np.array([lengths[large][group == g].max() for g in range(group.max() + 1)])
        demand = np.bincount(group, counts[large]).astype(float)
        stocks = [
            _Stock(lengths[large][group == g].tolist(), counts[large][group == g].tolist())
            for g in range(len(sizes))
        ]
        for column, times in configurations(sizes, demand, capacity):
            times = int(times + 1e-6)
            places = np.repeat(np.arange(len(sizes)), column)
            while times > 0 and len(places):
                # The longest pieces left in each group, for as many sequences as they last.
                chosen = [stocks[g].longest() for g in places]
                if None in chosen:
                    break
                need = defaultdict(int)
                for g, n in zip(places, chosen):
                    need[g, n] += 1
                repeat = min([times, *(stocks[g].left[n] // k for (g, n), k in need.items())])
                if repeat == 0:
                    # Fewer pieces of a length are left than one sequence takes.
                    repeat, chosen = 1, []
                    for g in places:
                        n = stocks[g].longest()
                        if n is None:
                            break
                        stocks[g].left[n] -= 1
                        left[n] -= 1
                        chosen.append(n)
                else:
                    for (g, n), k in need.items():
                        stocks[g].left[n] -= repeat * k
                        left[n] -= repeat * k
                runs.append((repeat, tuple(chosen)))
                times -= repeat
    return _best_fit(runs, left, capacity)


def _best_fit(runs: list[tuple[int, tuple[int, ...]]], left: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Put the pieces in ``left``, longest first, where they leave the least room."""
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for times, chosen in runs:
        by_room[capacity - sum(chosen)].append((times, chosen))
    rooms = sorted(by_room)

    def put(times: int, chosen: tuple[int, ...], room: int) -> None:
        if room not in by_room or not by_room[room]:
            at = bisect.bisect_left(rooms, room)
            if at == len(rooms) or rooms[at] != room:
                rooms.insert(at, room)
        by_room[room].append((times, chosen))

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect.bisect_left(rooms, length)
            while at < len(rooms) and not by_room[rooms[at]]:
                rooms.pop(at)
            if at == len(rooms):
                # No sequence has room: open new ones, each filled with this length.
                fit = min(capacity // length, count)
                put(count // fit, (length,) * fit, capacity - fit * length)
                count -= count // fit * fit
                continue
            room = rooms[at]
            times, chosen = by_room[room].pop()
            fit = room // length
            if count >= fit:
                used = min(times, count // fit)
            else:
                used, fit = 1, count
            if times > used:
                by_room[room].append((times - used, chosen))
            put(used, chosen + (length,) * fit, room - fit * length)
            count -= used * fit
    return [run for room in sorted(by_room) for run in by_room[room]]


def _places(runs: list[tuple[int, tuple[int, ...]]]) -> dict[str, np.ndarray]:
    """Where the pieces go that hold positions first, first + 1, ... in order of length."""
    sequence, rows = 0, []
    for times, chosen in runs:
        offset = 0
        for length in chosen:
            rows.append((length, sequence, times, offset))
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    first = np.cumsum(table[:, 2]) - table[:, 2]
    return {"first": first, "sequence": table[:, 1], "offset": table[:, 3]}


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document's tokens are its text's ids and one end-of-document id; only
    documents longer than ``capacity`` are cut.
    """
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        step = 4 * capacity
        rows = [
            (k, at // step, at // 4, len(part) // 4, zlib.crc32(part))
            for k, ids in enumerate(encoder(vocabulary).ids(batch["text"].to_pylist()))
            for whole in [ids + end]
            for at in range(0, len(whole), step)
            for part in [whole[at : at + step]]
        ]
        k, piece, start, length, crc = (np.array(c, dtype=np.int64) for c in zip(*rows))
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(k)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
            names=["doc_id", "piece", "start", "length", "ids_crc32"],
        )

    return map_batches(ids_and_texts(docs), cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of ``docs`` with ``sequence_id`` and ``offset``, in few sequences without gaps.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text is one end-of-document token; null and repeated ids are packed like
    any other row.  An empty table gives an empty result.
    """
    pieces = staged(token_pieces(docs, vocabulary, capacity), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan(histogram, capacity))

    # Positions in order of length: sorted partitions, and the number of rows before each.
    ordered = pieces.repartitionByRange("length", "doc_id", "piece", "ids_crc32")
    ordered = ordered.sortWithinPartitions("length", "doc_id", "piece", "ids_crc32")
    ordered = staged(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered-pieces")
    part = F.shiftright("row", 33)
    sizes = {r["part"]: r["count"] for r in ordered.groupBy(part.alias("part")).count().collect()}
    before = np.zeros(max(sizes, default=0) + 2, dtype=np.int64)
    for k, n in sizes.items():
        before[k + 1] = n
    before = np.cumsum(before)

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        row = batch["row"].to_numpy()
        position = before[row >> 33] + (row & ((1 << 33) - 1))
        at = np.searchsorted(places["first"], position, side="right") - 1
        sequence = places["sequence"][at] + position - places["first"][at]
        columns = batch.select([c for c in batch.schema.names if c != "row"])
        return pa.RecordBatch.from_arrays(
            [*columns.columns, pa.array(sequence), pa.array(places["offset"][at])],
            names=[*columns.schema.names, "sequence_id", "offset"],
        )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_batches(ordered, place, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` packed into training sequences."""
    return pack(read_table(spark, tables_dir, "documents"), vocabulary_path())
