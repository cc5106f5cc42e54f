"""Read corpus trees and stored count files straight from a file system.

A corpus tree is ``<root>/<split>/<label>/<file>``; each file is one
document.  A corpus can hold millions of small files, and Spark's own file
sources keep an entry for each of them in the driver.  So tasks list the class
folders and read the files, by ``pyarrow.fs``, and the driver only sees the class folders.

Stored model trees hold few ``term<TAB>count`` text files, which Spark reads whole
(``wholetext``).  Its listing already skips names starting with ``.`` or ``_``
(checksum and temporary files).  ``_metadata.file_path`` is a URI, so its
percent-encoding is undone (a literal ``+`` is protected first, since URL decoding
would turn it into a space).
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.sources.corpus import CORPUS_COLUMNS, CORPUS_SPLITS

LISTING = "doc_path string, n_bytes long, modified_at timestamp"
# File names, and bytes of text, that a task passes on at a time.
NAMES_AT_ONCE = 10_000
BYTES_AT_ONCE = 16 << 20


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path``, for use in a task, and the path on it."""
    parts = urlparse(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path.rstrip("/")
    system, found = fs.FileSystem.from_uri(path)
    return system, found.rstrip("/")


def _relative_path(root: str, uri: str = "_metadata.file_path") -> F.Column:
    """Path of each file relative to ``root``, percent-encoding undone."""
    base = urlparse(root).path.rstrip("/") + "/"
    decoded = F.url_decode(F.regexp_replace(F.col(uri), r"\+", "%2B"))
    start = F.instr(decoded, base) + F.lit(len(base))
    return decoded.substr(start, F.lit(1 << 30))


def _folders(system: fs.FileSystem, path: str) -> list[str]:
    return [f.base_name for f in system.get_file_info(fs.FileSelector(path)) if f.type == fs.FileType.Directory]


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(doc_path, n_bytes, modified_at): the visible files ``<split>/<label>/<file>`` under ``root``, empty ones too.

    ``doc_path`` is relative to ``root``.  Each class folder is listed by one task.
    """
    system, base = file_system(root)
    folders = [f"{split}/{label}" for split in _folders(system, base) for label in _folders(system, f"{base}/{split}")]

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(root)
        for folder in (f for batch in batches for f in batch["folder"].to_pylist()):
            files = [
                f for f in system.get_file_info(fs.FileSelector(f"{base}/{folder}"))
                if f.type == fs.FileType.File and not f.base_name.startswith((".", "_"))
            ]
            for i in range(0, len(files), NAMES_AT_ONCE):
                some = files[i : i + NAMES_AT_ONCE]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([f"{folder}/{f.base_name}" for f in some], pa.string()),
                        pa.array([f.size for f in some], pa.int64()),
                        pa.array([f.mtime_ns // 1_000_000 * 1000 for f in some], pa.timestamp("us", "UTC")),
                    ],
                    names=["doc_path", "n_bytes", "modified_at"],
                )

    named = spark.createDataFrame([(f,) for f in folders], "folder string")
    return named.repartition(max(1, len(folders))).mapInArrow(list_folders, LISTING)


def _read_documents(files: DataFrame, root: str) -> DataFrame:
    """The corpus of the ``files`` (as :func:`list_files`) under ``root``; those without bytes are not opened."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(root)
        for batch in batches:
            texts, first, size = [], 0, 0
            for i, (path, n_bytes) in enumerate(zip(batch["doc_path"].to_pylist(), batch["n_bytes"].to_pylist()), 1):
                text = b""
                if n_bytes:
                    with system.open_input_stream(f"{base}/{path}") as file:
                        text = file.read()
                texts.append(text)
                size += len(text)
                if size >= BYTES_AT_ONCE or i == batch.num_rows:
                    done = batch.slice(first, i - first)
                    yield pa.RecordBatch.from_arrays(
                        [done["doc_path"], pa.array(texts, pa.binary()), done["modified_at"]],
                        names=["doc_path", "text", "modified_at"],
                    )
                    texts, first, size = [], i, 0

    # The names are few bytes, so the number of tasks that read files is given.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dated = files.withColumn("modified_at", F.when(F.col("n_bytes") > 0, F.col("modified_at")))
    docs = dated.repartition(tasks, "doc_path").mapInArrow(read, "doc_path string, text binary, modified_at timestamp")
    parts = F.split(F.col("doc_path"), "/", -1)
    return docs.select(
        "doc_path",
        parts[0].alias("split"),
        parts[1].alias("label"),
        parts[2].alias("file_name"),
        F.col("text").cast("string").alias("text"),
        "modified_at",
    ).select(*CORPUS_COLUMNS)


def read_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus of the text files ``input/train/<label>/<file>`` and ``input/test/<label>/<file>`` in ``folder``.

    ``doc_path`` starts at ``input/``; names and labels are kept as they are in the folder.
    Zero-byte files are documents with an empty text and no ``modified_at``.
    """
    root = f"{folder.rstrip('/')}/input"
    files = list_files(spark, root).where(F.substring_index("doc_path", "/", 1).isin(*CORPUS_SPLITS))
    return _read_documents(files, root).withColumn("doc_path", F.concat(F.lit("input/"), "doc_path"))


def read_corpus_tree(spark: SparkSession, root: str, listing: DataFrame | None = None) -> DataFrame:
    """The corpus under ``root`` (``<split>/<label>/<file>``), columns as the corpus.

    ``listing`` (relative ``doc_path``) keeps listed zero-byte files as empty
    documents.  ``modified_at`` is the file's modification time.
    """
    files = list_files(spark, root).where("n_bytes > 0")
    if listing is not None:
        files = listing.select("doc_path").where("size(split(doc_path, '/', -1)) = 3").join(files, "doc_path", "left")
    return _read_documents(files, root)


def read_line_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """(file_path, line_no, line) for every file matching ``<root>/<pattern>``.

    Lines end with LF; a CR before it stays part of the line, so stored
    files with CRLF endings are caught by validation rather than hidden.
    """
    root = root.rstrip("/")
    files = spark.read.text(f"{root}/{pattern}", wholetext=True).select(
        _relative_path(root).alias("file_path"), F.col("value").alias("text")
    )
    pieces = F.split(F.col("text"), "\n", -1)
    body = F.when(F.col("text").endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return files.select("file_path", F.posexplode(body).alias("pos", "line")).select(
        "file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def read_model_tree(spark: SparkSession, root: str) -> DataFrame:
    """Lines of a stored model tree (class counts and class totals), paths from ``output/``."""
    counts = read_line_files(spark, root, "output/*/part-*")
    totals = read_line_files(spark, root, "output/vocabulary/*/part-*")
    return counts.unionByName(totals)


def read_vector_tree(spark: SparkSession, root: str) -> DataFrame:
    """Lines of stored document vectors ``output/test/<label>/<doc_file>/part-*``."""
    return read_line_files(spark, root, "output/test/*/*/part-*")
