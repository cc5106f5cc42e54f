"""The corpus stored as a Parquet table partitioned by split and label.

Partitioning by folder lets later jobs read one class pair or one split by
partition pruning.  Partition values are read back as strings with an explicit
schema, so labels such as ``01`` keep their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from doclabel.sources.corpus import CORPUS_COLUMNS

CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("doc_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)


# Layout of the published corpus table, and of corpus stages inside a job run
# (fewer, larger files; the label stays a column that filters can use).
TABLE_PARTITIONS = ("split", "label")
STAGE_PARTITIONS = ("split",)


def write_corpus(corpus: DataFrame, path: str, mode: str = "errorifexists",
                 partition_by: tuple[str, ...] = TABLE_PARTITIONS) -> None:
    """Write ``corpus`` to ``path`` partitioned by ``partition_by``.

    The published layout is first range-partitioned on (split, label,
    doc_path): each task then holds a contiguous slice, writes into one or
    two folders instead of every folder, and a large class spreads over many
    evenly sized files.
    """
    rows = corpus.select(*[f.name for f in CORPUS_SCHEMA.fields])
    if tuple(partition_by) == TABLE_PARTITIONS:
        partitions = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionByRange(partitions, "split", "label", "doc_path")
    rows.write.mode(mode).partitionBy(*partition_by).parquet(path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus table written by :func:`write_corpus`."""
    return spark.read.schema(CORPUS_SCHEMA).parquet(path).select(*CORPUS_COLUMNS)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return it read back with the same schema."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
