"""Write counts as plain ``term<TAB>count`` text, and the legacy output tree.

Lines are written without header, quoting or escaping, so any term survives
unchanged; numbers are plain decimals.  Within a folder lines are in
ascending byte order of the term: rows are range-partitioned on the term, so
part files in name order hold consecutive term ranges and each is sorted.
No single task ever holds a whole class.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclabel.functions.count_lines import count_line
from doclabel.operators.ranking import positions
from doclabel.sources.files import file_system


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def count_text(term: str | F.Column, n: str | F.Column) -> F.Column:
    """``term<TAB>n`` with n in plain decimal."""
    t = F.col(term) if isinstance(term, str) else term
    c = F.col(n) if isinstance(n, str) else n
    return F.concat(t, F.lit("\t"), c.cast("long").cast("string"))


def _write_sorted_text(lines: DataFrame, path: str, keys: list[str], partition_by: list[str],
                       partitions: int) -> None:
    (
        lines.repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
        .select(*partition_by, F.col("line").alias("value"))
        .write.mode("errorifexists")
        .partitionBy(*partition_by)
        .text(path)
    )


def write_counts_tsv(class_terms: DataFrame, path: str, rank_path: str, partitions: int) -> DataFrame:
    """Write one text folder per label (``label=<label>``) and return the lines.

    Returns label, line_no (1-based position in term byte order within the
    label) and line, as written.
    """
    lines = class_terms.select("label", "term", count_text("term", "n").alias("line"))
    _write_sorted_text(lines, path, ["label", "term"], ["label"], partitions)
    ranked = positions(lines, ["label"], ["term"], rank_path, partitions)
    return ranked.select("label", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def read_counts_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read folders written by :func:`write_counts_tsv` back as (label, term, n, reason)."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("label", T.StringType())])
    raw = spark.read.schema(schema).text(path)
    parsed = raw.select("label", count_line("value").alias("p"))
    return parsed.select("label", "p.term", "p.n", "p.reason")


def legacy_layout_lines(pair_terms: DataFrame, positive: str, negative: str, line_totals: dict[str, int],
                        vocab_size: int, test_terms: DataFrame, spark: SparkSession) -> DataFrame:
    """(file_path, sort_key, line) of every file of the legacy output tree.

    ``pair_terms`` has term, n_pos, n_neg; ``test_terms`` has label,
    file_name, term, tf of the test documents with tokens.
    """
    per_class = pair_terms.select(
        "term",
        F.explode(F.array(
            F.struct(F.lit(positive).alias("label"), F.col("n_pos").alias("n")),
            F.struct(F.lit(negative).alias("label"), F.col("n_neg").alias("n")),
        )).alias("c"),
    ).where(F.col("c.n") > 0).select(
        F.concat(F.lit("output/"), F.col("c.label"), F.lit("/part-r-00000")).alias("file_path"),
        F.col("term").alias("sort_key"),
        count_text("term", "c.n").alias("line"),
    )
    total = pair_terms.select(
        F.lit("output/TOTAL/part-r-00000").alias("file_path"),
        F.col("term").alias("sort_key"),
        count_text("term", F.col("n_pos") + F.col("n_neg")).alias("line"),
    )
    scalars = spark.createDataFrame(
        [(f"output/vocabulary/{lab}/part-r-00000", "", str(line_totals[lab])) for lab in (positive, negative)]
        + [("output/vocabulary/TOTAL/part-r-00000", "", str(vocab_size))],
        "file_path string, sort_key string, line string",
    )
    vectors = test_terms.select(
        F.concat(F.lit("output/test/"), F.col("label"), F.lit("/"), F.col("file_name"),
                 F.lit("/part-r-00000")).alias("file_path"),
        F.col("term").alias("sort_key"),
        count_text("term", "tf").alias("line"),
    )
    return per_class.unionByName(total).unionByName(scalars).unionByName(vectors)


def write_named_files(lines: DataFrame, root: str, staging: str) -> None:
    """Write each ``file_path`` of (file_path, line_no, line) as the text file of exactly that name under ``root``.

    Spark chooses its own file names, so the tasks write the files themselves: first under
    ``staging``, then moved to their place, so that no file is ever seen half written.  A
    file is sorted and written by one task, which may spill.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(root)
        written = f"{file_system(staging)[1]}/{uuid.uuid4().hex}"
        system.create_dir(written)
        runs = (run for batch in batches for run in _file_runs(batch))
        for n, (path, parts) in enumerate(groupby(runs, itemgetter(0))):
            with system.open_output_stream(f"{written}/{n}", compression=None) as file:
                for _, part in parts:
                    file.write(part)
            target = f"{base}/{path}"
            system.create_dir(target.rpartition("/")[0])
            system.move(f"{written}/{n}", target)
        yield pa.RecordBatch.from_pydict({"done": [True]})

    rows = lines.repartition("file_path").sortWithinPartitions("file_path", "line_no")
    rows.select("file_path", F.col("line").cast("binary")).mapInArrow(write, "done boolean").count()


def _file_runs(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """(file_path, text) of each run of lines of one file in ``batch``."""
    runs = pc.run_end_encode(batch["file_path"])
    lines, first = batch["line"].to_pylist(), 0
    for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
        yield path, b"\n".join(lines[first:end]) + b"\n"
        first = end


def write_legacy_layout(lines: DataFrame, root: str, rank_path: str, partitions: int) -> DataFrame:
    """Write the legacy tree under ``root`` and return (file_path, line_no, line).

    Every file has its exact legacy name, such as ``output/<label>/part-r-00000``.  The
    returned rows are also written as a Parquet table ``lines`` beside the
    tree, the form the stored-model readers take.  Fails if ``root/output``
    already exists.
    """
    spark = lines.sparkSession
    if path_exists(spark, f"{root}/output"):
        raise FileExistsError(f"{root}/output already exists; refusing to overwrite it")
    ranked = positions(lines, ["file_path"], ["sort_key"], rank_path, partitions)
    ranked = ranked.select("file_path", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")
    ranked.write.mode("errorifexists").parquet(f"{root}/lines")
    table = spark.read.parquet(f"{root}/lines")
    write_named_files(table, root, f"{rank_path}-files")
    return table
