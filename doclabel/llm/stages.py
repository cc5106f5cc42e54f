"""Shared steps of the operators: reading texts, writing stages, bounded key filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.workspace import new_run_dir

# Bits of a key filter; its table has a row for each 64 bits, so its size never grows.
FILTER_BITS = 1 << 23
# Bytes of rows that a function on batches gets at a time; Spark's own batches may hold a whole partition.
PART_BYTES = 4 << 20


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the whole text as UTF-8 bytes; a null text counts as empty."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.coalesce(docs["text"].cast("binary"), F.lit(b"")).alias("text"),
    )


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which also cuts its lineage."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in order, in parts of at most PART_BYTES; a longer row is a part of its own."""
    if batch.num_rows > 1 and batch.nbytes > PART_BYTES:
        half = batch.num_rows // 2
        yield from _parts(batch.slice(0, half))
        yield from _parts(batch.slice(half))
    elif batch.num_rows:
        yield batch


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply ``function`` to the rows of ``df`` in Arrow batches of bounded size; None stands for no rows.

    What ``function`` copies and returns is thus small, however much text a partition holds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                out = function(part)
                if out is not None:
                    yield out

    return df.mapInArrow(run, schema)


def _bit(key: Column) -> tuple[Column, Column]:
    """(64-bit word, bit within it) that stand for ``key`` in a filter."""
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    return F.shiftright(bit, 6), F.pmod(bit, F.lit(64)).cast("int")


def _marked(df: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """``df`` with ``_maybe``: false only if ``key`` does not occur in ``wanted``.

    ``wanted`` is folded into a bitmap of fixed size, the only thing broadcast.
    """
    word, place = _bit(F.col(wanted_key))
    bits = (
        wanted.select(word.alias("_word"), place.alias("_place"))
        .groupBy("_word")
        .agg(F.expr("bit_or(shiftleft(1L, _place))").alias("_bits"))
    )
    word, place = _bit(F.col(key))
    return (
        df.withColumn("_word", word)
        .withColumn("_at", place)
        .join(F.broadcast(bits), "_word", "left")
        .withColumn("_maybe", F.expr("(shiftrightunsigned(coalesce(_bits, 0L), _at) & 1L) = 1L"))
        .drop("_word", "_at", "_bits")
    )


def possible_matches(df: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` may occur in ``wanted``: all that do, and a few others.

    It keeps most rows of ``df`` out of the shuffle of the exact join that follows.
    """
    return _marked(df, key, wanted, wanted_key).where("_maybe").drop("_maybe")


def split_by_matches(df: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` is surely not in ``wanted``, the others)."""
    marked = _marked(df, key, wanted, wanted_key)
    return marked.where("not _maybe").drop("_maybe"), marked.where("_maybe").drop("_maybe")


def without(df: DataFrame, key: str, removed: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in the only column of ``removed``.

    Only rows that may be removed are shuffled; the others pass where they are.
    """
    marked = _marked(df, key, removed, removed.columns[0])
    unsure = marked.where("_maybe")
    unsure = unsure.join(removed, unsure[key] == removed[removed.columns[0]], "left_anti")
    return marked.where("not _maybe").unionByName(unsure).drop("_maybe").select(df.columns)
