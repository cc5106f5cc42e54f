"""Exact 0-based positions of rows in sorted order, within optional groups.

A row-number window without a partition, or over one very large group, runs
in a single task.  Instead rows are range-partitioned and sorted on
(group, order), each row records its partition id and generated row id, and a
small table of per-(partition, group) counts becomes running offsets.  The
offset table has at most (partitions x groups present in each partition)
rows, so it is joined back by broadcast only when that bound is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33
# Largest offset table shipped whole to every executor.
OFFSETS_BROADCAST_MAX = 1_000_000


def positions(df: DataFrame, groups: list[str], order: list[str], path: str, partitions: int) -> DataFrame:
    """``df`` with ``_pos``: 0-based rank by ``order`` within ``groups``.

    The sorted rows are written to ``path`` first so that the ranking and the
    counts are taken from the same partitioning.
    """
    spark = df.sparkSession
    keys = groups + order
    (
        df.repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .write.mode("errorifexists")
        .parquet(path)
    )
    ranked = spark.read.parquet(path)
    blocks = ranked.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    running = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_off", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    n_blocks = blocks.count()
    offsets = offsets.select("_pid", *groups, "_off", "_first")
    if n_blocks <= OFFSETS_BROADCAST_MAX:
        offsets = F.broadcast(offsets)
    return (
        ranked.join(offsets, ["_pid", *groups], "inner")
        .withColumn("_pos", F.col("_off") + F.col("_mid") - F.col("_first"))
        .drop("_pid", "_mid", "_off", "_first")
    )
