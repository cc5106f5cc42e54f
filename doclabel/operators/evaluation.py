"""Confusion counts and quality figures for two-class predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doclabel.functions.ratios import quality_columns
from doclabel.sources.corpus_table import write_table

METRIC_COLUMNS = ["tp", "fp", "tn", "fn", "precision", "recall", "f1", "accuracy"]


def confusion_counts(predictions: DataFrame, positive: str, negative: str) -> DataFrame:
    """One row of tp, fp, tn, fn over predictions whose label is one of the classes."""
    lab, pred = F.col("label"), F.col("predicted")
    return predictions.agg(
        F.count_if((lab == positive) & (pred == positive)).alias("tp"),
        F.count_if((lab == negative) & (pred == positive)).alias("fp"),
        F.count_if((lab == negative) & (pred == negative)).alias("tn"),
        F.count_if((lab == positive) & (pred == negative)).alias("fn"),
    )


def with_quality(counts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Append precision, recall, f1 and accuracy (NULL when undefined)."""
    keep = keep or []
    return counts.select(*keep, "tp", "fp", "tn", "fn", *quality_columns())


def evaluate(predictions: DataFrame, positive: str, negative: str) -> DataFrame:
    """tp, fp, tn, fn, precision, recall, f1, accuracy in one row."""
    return with_quality(confusion_counts(predictions, positive, negative))


# Scores this much below a threshold still reach it, so that rounding separates no equal documents.
THRESHOLD_TOLERANCE = 1e-6


def threshold_counts(predictions: DataFrame, positive: str, negative: str, path: str) -> DataFrame:
    """(log_odds, tp, fp, tn, fn): the confusion counts with each distinct score as the threshold.

    Documents of one score are counted first.  Scores and thresholds are then sorted
    together over range partitions, each with its own running totals; only the totals of
    whole partitions, as many rows as there are partitions, pass through the Spark driver.
    The sorted points are written to ``path``.
    """
    spark = predictions.sparkSession
    lab, score = F.col("label"), F.col("log_odds")
    counted = predictions.groupBy("log_odds").agg(
        F.count_if(lab == positive).alias("pos"), F.count_if(lab == negative).alias("neg")
    )
    none = F.lit(0).cast("long")
    points = counted.select(score.alias("at"), "pos", "neg", F.lit(None).cast("double").alias("threshold")).unionByName(
        counted.select((score - THRESHOLD_TOLERANCE).alias("at"), none.alias("pos"), none.alias("neg"), score.alias("threshold"))
    )
    # Equal places share a partition, so a threshold finds every score at its place.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = points.repartitionByRange(partitions, F.desc("at")).withColumn("part", F.spark_partition_id())
    points = write_table(points, path)
    higher, rows = [0, 0], []
    for r in sorted(points.groupBy("part").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).collect()):
        rows.append((r["part"], *higher))
        higher = [higher[0] + r["pos"], higher[1] + r["neg"]]
    offsets = spark.createDataFrame(rows, "part int, pos_before long, neg_before long")
    running = Window.partitionBy("part").orderBy(F.desc("at"), F.col("threshold").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reached = points.withColumns({"pos": F.sum("pos").over(running), "neg": F.sum("neg").over(running)})
    reached = reached.where("threshold is not null").join(F.broadcast(offsets), "part")
    tp, fp = F.col("pos") + F.col("pos_before"), F.col("neg") + F.col("neg_before")
    return reached.select(
        F.col("threshold").alias("log_odds"), tp.alias("tp"), fp.alias("fp"),
        (F.lit(higher[1]) - fp).alias("tn"), (F.lit(higher[0]) - tp).alias("fn"),
    )
