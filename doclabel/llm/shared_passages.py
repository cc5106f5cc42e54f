"""Removal of passages that other documents hold, by relative Lempel-Ziv parsing.

A document is written as a chain of factors, each a copy of words that a document
with a smaller id holds.  Only factors of 50 words or more count; their words go.

1. The reference is every phrase of 50 words at its first place in the collection.
   It is indexed by phrase hash, in blocks that Spark spreads over the cluster, and a
   document is looked up in all blocks at once.  Phrases that cannot repeat stay out:
   of the 20-word hashes in a phrase the smallest is its anchor, so a phrase that
   two documents share has an anchor that two documents share.
2. Parsing is greedy: from left to right, a factor starts at the first phrase with a
   place in the reference and grows while the words that follow are those at that
   place.  A factor may break off although another document goes on, so the phrases
   across its end are looked up too and start the next factor, which overlaps it.

Documents with the same words as one with a smaller id are one factor each, and
neither indexed nor looked up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.llm import words as W
from doclabel.llm.stages import map_batches, possible_matches, split_by_matches, staged, without
from doclabel.sources.tables import read_table

FACTOR_WORDS = 50
ANCHOR_WORDS = 20
FACTORS = "array<struct<start: int, length: int, source_id: bigint, source_start: int>>"


def _anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Of each text: a hash of all its words, and its anchors with the words that their phrases cover."""
    contents, n_words, sizes, found = [], [], [], []
    for block in W.scan(batch["text"].to_pylist(), lower=False):
        spans = W.SpanHashes(block.hashes)
        contents.append(spans.of(block.offsets[:-1], block.offsets[1:]))
        n_words.append(np.diff(block.offsets))
        places = np.arange(max(0, len(block.hashes) - ANCHOR_WORDS + 1))
        values = spans.of(places, places + ANCHOR_WORDS)
        at = W.leftmost_minima(values, FACTOR_WORDS - ANCHOR_WORDS + 1)
        phrase = np.flatnonzero(block.text[: len(at)] == block.text[FACTOR_WORDS - 1 :]) if len(at) else at
        first = np.flatnonzero(np.diff(at[phrase], prepend=-1))
        last = np.append(first[1:], len(phrase))[: len(first)] - 1
        text = block.text[phrase[first]]
        begin = block.offsets[text]
        sizes.append(np.bincount(text, minlength=block.n_texts))
        found.append((values[at[phrase[first]]], phrase[first] - begin, phrase[last] + FACTOR_WORDS - begin))
    anchor, start, end = (np.concatenate(c) for c in zip(*found))
    offsets = pa.array(np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int32))
    lists = [pa.array(anchor.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))]
    return pa.RecordBatch.from_arrays(
        [
            batch["doc_id"],
            batch["version"],
            pa.array(np.concatenate(contents).view(np.int64)),
            pa.array(np.concatenate(n_words).astype(np.int32)),
            *(pa.ListArray.from_arrays(offsets, v) for v in lists),
        ],
        names=["doc_id", "version", "content", "n_words", "anchor", "start", "end"],
    )


def _phrases(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Hash and place of every phrase in the listed parts of each text."""
    parts, found = batch["parts"].to_pylist(), []
    for block in W.scan(batch["text"].to_pylist(), lower=False):
        spans = W.SpanHashes(block.hashes)
        for k in range(block.n_texts):
            row, begin = block.first + k, block.offsets[k]
            start = np.concatenate([np.arange(p["start"], p["end"] - FACTOR_WORDS + 1) for p in parts[row]])
            phrase = spans.of(start + begin, start + begin + FACTOR_WORDS)
            found.append((np.full(len(start), row), start.astype(np.int32), phrase.view(np.int64)))
    row, start, phrase = (np.concatenate(c) for c in zip(*found))
    ids = batch.select(["doc_id", "version"]).take(pa.array(row))
    return pa.RecordBatch.from_arrays(
        [*ids.columns, pa.array(start), pa.array(phrase)], names=["doc_id", "version", "start", "phrase"]
    )


def _parse(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Factors of each document from its phrases (start, source) that the reference holds."""
    offsets = batch["known"].offsets.to_numpy()
    known = batch["known"].flatten()
    start, source_id, source_start = (known.field(k).to_numpy(zero_copy_only=False) for k in range(3))
    row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
    order = np.lexsort((start, row))
    start, source_id, source_start = start[order], source_id[order], source_start[order]
    # A factor goes on while document and source advance together.
    goes_on = (row[1:] == row[:-1]) & (source_id[1:] == source_id[:-1])
    goes_on &= (np.diff(start) == 1) & (np.diff(source_start) == 1)
    first = np.flatnonzero(np.concatenate(([True], ~goes_on)))
    length = np.diff(np.append(first, len(start))) + FACTOR_WORDS - 1
    values = [start[first], length.astype(np.int32), source_id[first], source_start[first]]
    factors = pa.StructArray.from_arrays(list(map(pa.array, values)), names=["start", "length", "source_id", "source_start"])
    bounds = pa.array(np.searchsorted(row[first], np.arange(batch.num_rows + 1)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], batch["version"], pa.ListArray.from_arrays(bounds, factors)], names=["doc_id", "version", "factors"]
    )


def shared_factors(docs: DataFrame) -> DataFrame:
    """(doc_id, version, factors): what each document copies from documents with smaller ids.

    ``docs`` needs ``doc_id`` and ``text``; rows without either are left out.  ``version``
    is the text's ``xxhash64``.  A factor has its first word (``start``, from 0), its
    ``length`` in words and the place it copies; only documents with factors have rows.
    """
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text")
    )
    schema = "doc_id long, version long, content long, n_words int, anchor array<long>, start array<int>, end array<int>"
    anchors = map_batches(texts, _anchors, schema).where(F.col("n_words") >= FACTOR_WORDS)
    anchors = staged(anchors.withColumn("key", F.xxhash64("doc_id", "version")), "anchors")

    first = anchors.groupBy("content").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
    copies = anchors.select("doc_id", "version", "key", "content", "n_words").join(
        first.where("source_id < last_id").drop("last_id"), "content"
    )
    copies = staged(copies.where("doc_id > source_id"), "copies")
    whole = F.struct(F.lit(0).alias("start"), F.col("n_words").alias("length"), "source_id", F.lit(0).alias("source_start"))
    anchors = without(anchors, "key", copies.select(F.col("key").alias("copy_key")))

    places = anchors.select("doc_id", "version", F.explode(F.arrays_zip("anchor", "start", "end")).alias("a"))
    places = places.select("doc_id", "version", "a.*")
    several = F.min("doc_id") < F.max("doc_id")
    shared = places.groupBy("anchor").agg(several.alias("shared")).where("shared").select("anchor")
    shared = staged(shared, "shared-anchors")
    parts = possible_matches(places, "anchor", shared, "anchor").join(shared, "anchor", "left_semi")
    parts = parts.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("parts"))
    parts = staged(parts, "shared-parts")

    looked_up = possible_matches(texts, "doc_id", parts, "doc_id").join(parts, ["doc_id", "version"])
    phrases = staged(map_batches(looked_up, _phrases, "doc_id long, version long, start int, phrase long"), "phrases")
    reference = phrases.groupBy("phrase").agg(
        F.min(F.struct("doc_id", "start")).alias("source"), F.max("doc_id").alias("last_id")
    )
    reference = staged(reference.where("source.doc_id < last_id").select("phrase", "source"), "reference")
    known = possible_matches(phrases, "phrase", reference, "phrase").join(reference, "phrase")
    known = known.where("doc_id > source.doc_id").groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", F.col("source.doc_id").alias("source_id"), F.col("source.start").alias("source_start"))).alias("known")
    )
    parsed = map_batches(known, _parse, f"doc_id long, version long, factors {FACTORS}")
    copies = copies.select("doc_id", "version", F.array(whole).cast(FACTORS).alias("factors")).distinct()
    return staged(parsed.unionByName(copies), "factors")


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Each text without the words of its factors, and how many these were."""
    texts, factors, out, removed = batch["text"].to_pylist(), batch["factors"].to_pylist(), [], []
    for block in W.scan([text if found else b"" for text, found in zip(texts, factors)], lower=False):
        for k in range(block.n_texts):
            text, found = texts[block.first + k], factors[block.first + k]
            if not found:
                out.append(text)
                removed.append(0)
                continue
            a, b = block.offsets[k : k + 2]
            change = np.zeros(b - a + 1, dtype=np.int64)
            for factor in found:
                change[factor["start"]] += 1
                change[factor["start"] + factor["length"]] -= 1
            keep = np.cumsum(change)[:-1] == 0
            # A word goes with the white space behind it, the first also with that before it.
            starts = np.append(block.starts[a:b] - block.text_starts[k], len(text))
            starts[0] = 0
            edges = np.flatnonzero(np.diff(np.concatenate(([0], keep, [0]))))
            out.append(b"".join(text[starts[x] : starts[y]] for x, y in zip(edges[::2], edges[1::2])))
            removed.append(len(keep) - int(keep.sum()))
    return pa.RecordBatch.from_arrays(
        [batch["row"], pa.array(out, pa.binary()), pa.array(removed, pa.int64())], names=["row", "text", "removed_words"]
    )


def remove_shared_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the words that stand in factors, and ``removed_words``.

    All rows and columns stay; a column ``removed_words`` is replaced.  Null and empty
    texts and rows without a ``doc_id`` stay as they are.  Rows that share a
    ``doc_id`` take nothing from one another.  A text that is copied throughout becomes empty.
    """
    factors = shared_factors(docs)
    docs = docs.drop("removed_words")
    columns = [c for c in docs.columns if c != "text"]
    # Only texts that may have factors are shuffled.
    untouched, touched = split_by_matches(docs, "doc_id", factors, "doc_id")
    untouched = untouched.withColumn("removed_words", F.lit(0).cast("long"))
    touched = touched.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct(*columns).alias("row"), F.col("text").cast("binary").alias("text")
    )
    touched = touched.join(factors, ["doc_id", "version"], "left").select("row", "text", "factors")
    row = touched.schema["row"].dataType.simpleString()
    cut = map_batches(touched, _cut, f"row {row}, text binary, removed_words long")
    return untouched.unionByName(cut.select("row.*", F.col("text").cast("string").alias("text"), "removed_words"))


def documents_without_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document of ``documents``: word counts and a digest of the kept words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x09-\\x0D\\x20]+", " "))
    n_kept = F.when(F.col("kept") == "", 0).otherwise(F.length("kept") - F.length(F.replace("kept", F.lit(" "), F.lit(""))) + 1)
    return remove_shared_passages(docs).withColumn("kept", kept).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (n_kept + F.col("removed_words")).cast("long").alias("n_words"),
        F.col("removed_words").alias("n_removed"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
    )
