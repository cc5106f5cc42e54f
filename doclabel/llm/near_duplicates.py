"""Near-duplicate documents by compressed MinHash registers, confirmed on full shingle sets.

A document's set holds its distinct five-word shingles.  Every set is sketched
into 512 registers: shingles are dealt to the registers by hash, and a register
keeps the leading-zero count (6 bits) and the next 10 bits of the smallest hash
it received.  While registers of a small set are empty, its shingles are dealt
out again, so two registers agree with the probability that the sets' Jaccard
similarity gives.

1. Documents with equal sets form one class, and one document stands for it.
2. Four registers make a band, of which there are 32.  Classes that agree in a
   band share a bucket; first each is compared only with a bucket's smallest id.
3. In buckets that still hold several groups, classes of different groups are
   compared: the similarity is estimated from the low bytes of all registers,
   corrected for chance agreement, and a pair that may reach the threshold comes
   out once, from the first band in which it agrees.
4. These pairs are confirmed on the full sets.  Confirmed links give connected
   components.

Two documents at exactly 0.75 escape all bands with a probability of about 5 in
a million and the estimate with about 3 in 100,000; more similar ones far less.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.llm import words as W
from doclabel.llm.components import connected_components
from doclabel.llm.stages import ids_and_texts, map_batches, possible_matches, staged
from doclabel.sources.tables import read_table

REGISTERS = 512
BAND_REGISTERS = 4  # four registers of 16 bits fill one long
BANDS = 32
MANTISSA_BITS = 10
# Rounds in which the shingles of a small set are dealt to the registers.
ROUNDS = 64
# Chance that the low bytes of unrelated registers agree.
CHANCE = 1 / 256
# Standard errors by which an estimate may fall short and still be confirmed on the sets.
SLACK = 4.0
# Sets smaller than this are confirmed without an estimate.
SMALL_SET = 32
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_VALUE_BITS = 55


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(texts x REGISTERS) 16-bit registers of the texts' distinct shingle hashes."""
    n = len(bounds) - 1
    least = np.full(n * REGISTERS, _EMPTY)
    row = np.repeat(np.arange(n), np.diff(bounds))
    open_rows = np.diff(bounds) > 0
    for turn in range(ROUNDS):
        active = open_rows[row]
        hashes, row = hashes[active], row[active]
        if not len(row):
            break
        spread = W.mix(hashes ^ np.uint64((turn + 1) * 0x51ED270B7F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        cell = row * REGISTERS + (spread & np.uint64(REGISTERS - 1)).astype(np.int64)
        # An earlier turn's value is smaller than any of a later turn.
        np.minimum.at(least, cell, (spread >> np.uint64(9)) | np.uint64(turn << _VALUE_BITS))
        open_rows &= (least.reshape(n, REGISTERS) == _EMPTY).any(axis=1)
    least = least.reshape(n, REGISTERS)
    _fill(least)
    value = (least & np.uint64((1 << _VALUE_BITS) - 1)).astype(np.int64)
    bits = np.frexp(value.astype(np.float64))[1].astype(np.int64)
    shift = bits - 1 - MANTISSA_BITS
    mantissa = np.where(shift >= 0, value >> np.maximum(shift, 0), value << np.maximum(-shift, 0))
    zeros = (_VALUE_BITS - bits).clip(0, 63)
    return (zeros << MANTISSA_BITS | mantissa & ((1 << MANTISSA_BITS) - 1)).astype(np.uint16)


def _fill(least: np.ndarray) -> None:
    """Give registers still empty the value of another, tried in the same order for all texts."""
    filled = least != _EMPTY
    source = least.copy()
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        order = W.mix(np.arange(REGISTERS, dtype=np.uint64) + np.uint64(attempt << 20))
        donor = (order & np.uint64(REGISTERS - 1)).astype(np.int64)[column]
        found = filled[row, donor]
        least[row[found], column[found]] = source[row[found], donor[found]]
        row, column = row[~found], column[~found]


def _sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    sizes, high, low, sketches = [], [], [], []
    for block in W.scan(texts):
        hashes, bounds = W.shingle_sets(block)
        sizes.append(np.diff(bounds))
        for out, values in ((high, W.mix(hashes)), (low, W.mix(hashes + np.uint64(1)))):
            total = np.zeros(len(values) + 1, dtype=np.uint64)
            np.cumsum(values, out=total[1:])
            out.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
        sketches.append(registers(hashes, bounds))
    sketch = np.concatenate(sketches)
    return pa.RecordBatch.from_arrays(
        [
            batch["doc_id"],
            pa.array(np.concatenate(sizes)),
            pa.array(np.concatenate(high)),
            pa.array(np.concatenate(low)),
            _longs(sketch[:, : BANDS * BAND_REGISTERS]),
            _longs(sketch.astype(np.uint8)),
        ],
        names=["doc_id", "n_shingles", "high", "low", "bands", "fine"],
    )


def _longs(rows: np.ndarray) -> pa.ListArray:
    """Each row's bytes as an array of longs."""
    values = np.ascontiguousarray(rows).view(np.int64)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _may_link(threshold: float) -> F.Column:
    """Whether sketches a and b leave a link possible."""
    # Each byte that differs is folded onto its lowest bit (masks 0x0f0f... and 0x0101...).
    differing = (
        "aggregate("
        "zip_with(fine_a, fine_b, (p, q) -> ((p ^ q) | shiftrightunsigned(p ^ q, 4)) & 1085102592571150095L),"
        " 0L, (n, x) -> n + bit_count((x | shiftrightunsigned(x, 1) | shiftrightunsigned(x, 2)"
        " | shiftrightunsigned(x, 3)) & 72340172838076673L))"
    )
    estimate = (1 - F.expr(differing) / REGISTERS - CHANCE) / (1 - CHANCE)
    least = threshold - SLACK * (threshold * (1 - threshold) / REGISTERS) ** 0.5
    return (F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b")) & (
        (F.least("n_a", "n_b") < SMALL_SET) | (estimate >= least)
    )


def _side(df: DataFrame, k: str, *columns: str) -> DataFrame:
    """``df`` with the ids and sketch columns named for side ``k`` of a pair."""
    names = {"doc_id": k, "n_shingles": f"n_{k}"} | {c: f"{c}_{k}" for c in ("bands", "fine", "grp")}
    return df.select(*columns, *[F.col(c).alias(n) for c, n in names.items() if c in df.columns])


def _confirmed(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach the threshold."""
    percent = round(100 * threshold)

    def check(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        sets: list[list[np.ndarray]] = []
        for side in ("text_a", "text_b"):
            sets.append([])
            for block in W.scan(batch[side].to_pylist()):
                hashes, bounds = W.shingle_sets(block)
                sets[-1] += [hashes[lo:hi] for lo, hi in zip(bounds[:-1], bounds[1:])]
        keep = []
        for x, y in zip(*sets):
            common = len(x) + len(y) - len(np.union1d(x, y))
            keep.append(100 * common >= percent * (len(x) + len(y) - common))
        return batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ends = pairs.select(F.col("a").alias("end")).union(pairs.select("b"))
    texts = possible_matches(texts, "doc_id", ends, "end")
    side = lambda k: texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}"))
    joined = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
    return map_batches(joined, check, "a long, b long")


def _across_groups(members: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of classes that share a bucket, not yet a group, and may link.

    ``members``: bucket, band, doc_id, grp.
    """
    mixed = members.groupBy("bucket").agg(F.min("grp").alias("low"), F.max("grp").alias("high"))
    mixed = mixed.where("low != high").select("bucket")
    members = members.join(mixed, "bucket").join(classes, "doc_id")
    first_band = F.expr("array_position(zip_with(bands_a, bands_b, (p, q) -> p = q), true) = band + 1")
    return (
        _side(members, "a", "bucket", "band")
        .join(_side(members, "b", "bucket"), "bucket")
        .where((F.col("grp_a") < F.col("grp_b")) & first_band & _may_link(threshold))
        .select("a", "b")
    )


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Documents
    without words (null or empty texts too) link with nothing.  Rows that repeat
    a ``doc_id`` are sketched each and get the same component if their texts are
    alike.  A null ``doc_id`` cannot be linked: its row has a null component and
    is kept.  An empty table gives an empty result.
    """
    texts = ids_and_texts(docs)
    sketches = staged(
        map_batches(texts, _sketch, "doc_id long, n_shingles long, high long, low long, bands array<long>, fine array<long>"),
        "sketches",
    )
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = staged(
        named.groupBy("high", "low", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("fine").alias("fine")
        ),
        "classes",
    )
    members = classes.select("doc_id", F.posexplode("bands").alias("band", "key")).select(
        F.xxhash64("band", "key").alias("bucket"), "band", "doc_id"
    )
    leaders = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("n"))
        .where("n > 1")
        .select("bucket", "leader")
    )
    shared = staged(members.join(leaders, "bucket"), "buckets")
    first = shared.where("doc_id != leader").groupBy("doc_id").agg(F.min("leader").alias("a"))
    first = (
        _side(first.join(classes, "doc_id"), "b", "a")
        .join(_side(classes, "a"), "a")
        .where(_may_link(threshold))
        .select("a", "b")
    )
    links = staged(_confirmed(staged(first, "pairs"), texts, threshold), "links")
    groups = connected_components(links)

    grouped = shared.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "band", "doc_id", F.coalesce("component", "doc_id").alias("grp")
    )
    rest = staged(_across_groups(grouped, classes, threshold), "pairs")
    more = _confirmed(rest, texts, threshold)
    groups = connected_components(
        more.union(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
    )

    classes = classes.select("high", "low", "n_shingles", F.col("doc_id").alias("first_id"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id", "doc_id")).otherwise(F.col("doc_id"))
    return (
        sketches.drop("bands", "fine")
        .join(classes, ["high", "low", "n_shingles"], "left")
        .join(groups, F.col("first_id") == F.col("node"), "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of every document of ``documents``."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
