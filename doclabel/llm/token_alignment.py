"""How the tokens of two tokenizers lie over each other in the same texts.

Both tokenizers cut the same bytes, so each token has a byte range.  For every token
start of one side, an as-of merge within the document finds the other side's token that
covers it; both directions together give all overlapping pairs.  Ends that both
sides share cut the tokens into groups of equal text.

Pairs of token ids are counted over all documents.  The most frequent pairs, of which
there are at most ``FREQUENT_PAIRS``, are looked up where the documents lie; only the
others are shuffled to their counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.llm.stages import map_batches, staged
from doclabel.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# How the byte-level vocabulary cuts texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 1 << 20
ID_BITS = 20  # of one token id
FREQUENT_PAIRS = 1 << 21


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class Entries:
    """What each id of a vocabulary stands for: its bytes, their number, and the id written out."""

    def __init__(self, entries: list[bytes]):
        self.bytes = np.array([*entries, None], dtype=object)[:-1]
        self.lengths = np.array([len(e) for e in entries])
        self._written = {
            mark: np.array([*(b"%d%c" % (i, mark) for i in range(len(entries))), None], dtype=object)[:-1]
            for mark in map(ord, ",|;")
        }

    def written(self, ids: np.ndarray, last: np.ndarray, mark: str) -> np.ndarray:
        """Each id in decimal, followed by ``mark`` where it is the ``last`` of its group, else by a comma."""
        out = self._written[ord(",")][ids]
        out[last] = self._written[ord(mark)][ids[last]]
        return out


class ByteTokens:
    """A byte-level vocabulary file of the ``tokenizers`` library; special strings are plain text.

    ``tiktoken`` finds the same ids in less than half the time.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding

        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        vocabulary, letters = spec["model"]["vocab"], _byte_letters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        special = {token["content"] for token in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in entry): i for entry, i in vocabulary.items() if entry not in special}
        if [vocabulary[x + y] for x, y in merges] != list(range(256, 256 + len(merges))):
            raise ValueError(f"the ids in {path} are not in the order of the merges")
        self._library = Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.entries = Entries([entry for entry, _ in sorted(ranks.items(), key=lambda r: r[1])])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._library.encode_to_numpy(f" {text}", disallowed_special=()) for text in texts]


class PieceTokens:
    """A ``sentencepiece`` model, which puts a space before the text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_file=path)
        pieces = self._library.id_to_piece(list(range(self._library.get_piece_size())))
        self.entries = Entries([
            bytes([int(p[3:5], 16)]) if self._library.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, dtype=np.uint32) for ids in self._library.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def tokenizers_of(byte_vocabulary: str, piece_model: str) -> tuple[ByteTokens, PieceTokens]:
    """The worker's tokenizers for both files."""
    return ByteTokens(byte_vocabulary), PieceTokens(piece_model)


@dataclass
class Side:
    """One tokenizer's tokens of consecutive texts; ranges count on from text to text."""

    ids: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, ids: list[np.ndarray], lengths: np.ndarray) -> Side:
        flat = np.concatenate(ids).astype(np.int64)
        end = np.cumsum(lengths[flat])
        return cls(flat, np.repeat(np.arange(len(ids)), list(map(len, ids))), end - lengths[flat], end)

    def covering(self, other: Side) -> np.ndarray:
        """For each token of this side, the ``other`` side's token over its first byte."""
        starts = pd.DataFrame({"start": self.start, "text": self.text})
        others = pd.DataFrame({"start": other.start, "text": other.text, "token": np.arange(len(other.start))})
        return pd.merge_asof(starts, others, on="start", by="text")["token"].to_numpy()


class Alignment:
    """Tokens ``a`` and ``b`` of the same texts, and what they have in common."""

    def __init__(self, texts: list[str], first: ByteTokens, second: PieceTokens):
        self.n_texts = len(texts)
        self.entries = first.entries, second.entries
        ids = first.encode(texts), second.encode(texts)
        for k, text in enumerate(texts):
            # Without the same bytes on both sides, ranges would not compare.
            whole = f" {text}".encode()
            if not text or any(b"".join(e.bytes[i[k]].tolist()) != whole for e, i in zip(self.entries, ids)):
                ids[0][k] = ids[1][k] = np.zeros(0, dtype=np.uint32)
        self.a, self.b = (Side.of(i, e.lengths) for e, i in zip(self.entries, ids))
        self.ends = np.intersect1d(self.a.end, self.b.end, assume_unique=True)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the ``a`` and ``b`` tokens that overlap, each pair once."""
        over_a, over_b = self.a.covering(self.b), self.b.covering(self.a)
        # Where both start together, the first direction has the pair already.
        new = self.a.start[over_b] != self.b.start
        return np.concatenate([np.arange(len(over_a)), over_b[new]]), np.concatenate([over_a, np.flatnonzero(new)])

    def groups_per_text(self) -> np.ndarray:
        return np.bincount(self.a.text[np.searchsorted(self.a.end, self.ends)], minlength=self.n_texts)

    def groups(self) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of both sides in order."""
        group_a, group_b = (np.searchsorted(self.ends, side.end) for side in (self.a, self.b))
        out = np.empty(len(group_a) + len(group_b), dtype=object)
        for entries, side, group, mark, before in (
            (self.entries[0], self.a, group_a, "|", np.searchsorted(group_b, group_a)),
            (self.entries[1], self.b, group_b, ";", np.searchsorted(group_a, group_b, side="right")),
        ):
            out[np.arange(len(group)) + before] = entries.written(side.ids, np.diff(group, append=-1) != 0, mark)
        sizes = sum(np.bincount(side.text, minlength=self.n_texts) for side in (self.a, self.b))
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        return [b"".join(out[x:y].tolist())[:-1] for x, y in zip(bounds, bounds[1:])]


def _blocks(texts: list[str]) -> list[tuple[int, int]]:
    """Ranges of consecutive texts of about BLOCK_BYTES, or one longer text."""
    sizes = np.cumsum([len(text) for text in texts])
    edges = np.flatnonzero(np.diff(sizes // BLOCK_BYTES, prepend=0)) if texts else []
    bounds = sorted({0, *map(int, edges), len(texts)})
    return list(zip(bounds, bounds[1:]))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def token_groups(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """(doc_id, groups): the token ids of both sides for each smallest stretch of text that both cut out.

    Written ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and texts that a tokenizer
    does not give back byte by byte, have no tokens and an empty string.
    """

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, groups = batch["text"].to_pylist(), []
        for x, y in _blocks(texts):
            groups += Alignment(texts[x:y], *tokenizers_of(byte_vocabulary, piece_model)).groups()
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([g.decode() for g in groups])], names=["doc_id", "groups"])

    return map_batches(_texts(docs), align, "doc_id long, groups string")


def _linked_ids(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Per row: token, group and link counts, groups_sha256, and its distinct id pairs with how often they are linked.

    A pair is the ``a`` id times 2**20 plus the ``b`` id.
    """

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, counts, digests, found = batch["text"].to_pylist(), [], [], []
        for x, y in _blocks(texts):
            both = Alignment(texts[x:y], *tokenizers_of(byte_vocabulary, piece_model))
            a, b = both.links()
            # Texts of a block are far fewer than 2**23, so one number holds a text and its pair.
            found_links = np.sort((both.a.text[a] << 2 * ID_BITS) + (both.a.ids[a] << ID_BITS) + both.b.ids[b])
            first = np.flatnonzero(np.diff(found_links, prepend=-1))
            times = np.diff(np.append(first, len(found_links)))
            text, pair = found_links >> 2 * ID_BITS, found_links & (1 << 2 * ID_BITS) - 1
            per_text = [np.bincount(t, minlength=y - x) for t in (both.a.text, both.b.text, text, text[first])]
            counts.append([per_text[0], per_text[1], both.groups_per_text(), *per_text[2:]])
            digests += [hashlib.sha256(g).hexdigest() if g else "" for g in both.groups()]
            found.append((pair[first], times))
        n_a, n_b, n_groups, n_links, sizes = (np.concatenate(c).astype(np.int64) for c in zip(*counts))
        pair, times = (np.concatenate(c) for c in zip(*found))
        bounds = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                *map(pa.array, (n_a, n_b, n_groups, n_links)),
                pa.array(digests),
                pa.ListArray.from_arrays(bounds, pa.array(pair)),
                pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32))),
            ],
            names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
        )

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    return map_batches(_texts(docs), align, schema)


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pairs in order, counts, best) of the most frequent pairs: whole counts, at most ``most`` pairs."""
    # How many pairs have each count; rarer counts than the bound allows stand together.
    steps = counts.groupBy(F.least("n", F.lit(10_000)).alias("n")).agg(F.count("*").alias("pairs")).orderBy(F.desc("n")).collect()
    least, total = None, 0
    for step in steps:
        total += step["pairs"]
        if total > most:
            break
        least = step["n"]
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    table = counts.where(F.col("n") >= least).toPandas().sort_values("pair")
    return table["pair"].to_numpy(), table["n"].to_numpy(), table["best"].to_numpy()


def aligned_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``n_links`` counts the
    overlapping tokens.  A pair of ids counts once for each row that links it; ``count_sum`` adds up these
    counts over the links, and ``n_best`` counts the links whose count is the highest of their
    first id.  Texts without tokens (see :func:`token_groups`) have zeros and an empty digest.
    """
    spark = docs.sparkSession
    linked = _linked_ids(docs, byte_vocabulary, piece_model).withColumn("row", F.monotonically_increasing_id())
    linked = staged(linked, "linked-tokens")
    counts = staged(linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    # One row for each id of the first vocabulary.
    highest = counts.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("n").alias("highest"))
    counts = counts.withColumn("a", F.shiftright("pair", ID_BITS)).join(F.broadcast(highest), "a")
    counts = staged(counts.select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pair-counts")
    known = spark.sparkContext.broadcast(_frequent(counts, frequent_pairs))

    def look_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, n, best = known.value
        bounds = batch["pairs"].offsets.to_numpy()
        pair, times = batch["pairs"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
        row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        at = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
        held = keys[at] == pair if len(keys) else np.zeros(len(pair), dtype=bool)
        at, rest = at[held], np.flatnonzero(~held)
        count_sum, n_best = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        np.add.at(count_sum, row[held], n[at] * times[held])
        np.add.at(n_best, row[held], best[at] * times[held])
        ends = pa.array(np.searchsorted(row[rest], np.arange(batch.num_rows + 1)).astype(np.int32))
        left = pa.StructArray.from_arrays([pa.array(pair[rest]), pa.array(times[rest])], names=["pair", "times"])
        return pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(count_sum), pa.array(n_best), pa.ListArray.from_arrays(ends, left)],
            names=["row", "count_sum", "n_best", "rest"],
        )

    schema = "row long, count_sum long, n_best long, rest array<struct<pair: bigint, times: int>>"
    looked_up = staged(map_batches(linked.select("row", "pairs", "times"), look_up, schema), "looked-up-pairs")
    rest = looked_up.select("row", F.explode("rest").alias("r")).select("row", "r.*").join(counts, "pair")
    rest = rest.select("row", (F.col("n") * F.col("times")).alias("count_sum"), (F.col("best").cast("long") * F.col("times")).alias("n_best"))
    sums = looked_up.select("row", "count_sum", "n_best").unionByName(rest)
    sums = sums.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return linked.drop("pairs", "times").join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of the two tokenizers in TOKENIZER_DIR over every document of ``documents``."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    return aligned_tokens(docs, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_MODEL))
