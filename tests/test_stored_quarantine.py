"""Stored lines that are set aside, and the exported tree, with lines made up for the tests."""

from __future__ import annotations

from doclabel.plans import maintenance_jobs, pair_jobs, stored_jobs
from doclabel.sources.files import read_vector_tree
from doclabel.sources.stored import stored_vectors

MODEL_LINES = [
    ("output/A/part-r-00000", 1, "wool\t3", None), ("output/A/part-r-00000", 2, "wool\t3", None),
    ("output/A/part-r-00001", 1, "wool\t2", None), ("output/A/part-r-00000", 3, "tea\t1", "conflict"),
    ("output/A/part-r-00000", 4, "tea\t2", "conflict"), ("output/A/part-r-00000", 5, "no tab", "form"),
    ("output/A/part-r-00000", 6, "cr\t1\r", "form"), ("output/TOTAL/part-r-00000", 1, "wool\t5", None),
    ("output/vocabulary/A/part-r-00000", 1, "12", None), ("output/vocabulary/B/part-r-00000", 1, "7", "lines"),
    ("output/vocabulary/B/part-r-00000", 2, "8", "lines"), ("output/vocabulary/B/part-r-00001", 1, "x", "form"),
    ("elsewhere/A", 1, "wool\t1", "path"),
]
VECTOR_LINES = [
    ("output/test/A/d 1/part-r-00000", 1, "wool\t2", None), ("output/test/A/d 1/part-r-00000", 2, "\t2", "form"),
    ("output/test/A/d2/part-r-00000", 1, "99999999999999999999", "form"),
]


def _tables(spark, folder) -> str:
    for name, rows in (("model_lines", MODEL_LINES), ("vector_lines", VECTOR_LINES)):
        lines = [r[:3] for r in rows]
        spark.createDataFrame(lines, "file_path string, line_no int, line string").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_reader_accepts_good_lines_and_writes_the_others_to_quarantine(spark, tmp_path):
    tables = _tables(spark, tmp_path / "tables")
    bad = {True: {r[:3] for r in MODEL_LINES if r[3]}, False: {r[:3] for r in VECTOR_LINES if r[3]}}
    for job, rows, expected in (
        (stored_jobs.read_stored_counts, [("A", "wool", 5)], bad[True]),
        (stored_jobs.read_stored_mass, [("A", 12, 1)], bad[True]),
        (stored_jobs.read_stored_vectors, [("A", "d 1", "wool", 2)], bad[False]),
    ):
        out = str(tmp_path / job.__name__)
        assert [tuple(r) for r in job(spark, tables, out_dir=out).collect()] == rows
        set_aside = spark.read.parquet(f"{out}/quarantine").collect()
        assert {tuple(r)[:3] for r in set_aside} == expected and all(r["reason"] for r in set_aside)
    both = stored_jobs.quarantine_count_lines(spark, tables).collect()
    assert {tuple(r)[:3] for r in both} == bad[True] | bad[False] and len(both) == len(bad[True] | bad[False])


def test_exported_vectors_read_back_from_their_files(spark, sf_tiny, tmp_path):
    maintenance_jobs.export_legacy_layout(spark, sf_tiny, out_dir=str(tmp_path / "export"))
    tree = tmp_path / "export" / "tree"
    names = {p.name for p in (tree / "output").rglob("*") if p.is_file() and p.suffix != ".crc"}
    assert names == {"part-r-00000"}
    found = {tuple(r) for r in stored_vectors(read_vector_tree(spark, str(tree))).collect()}
    rows = pair_jobs.vectorize_test_set(spark, sf_tiny).collect()
    assert found == {(r["label"], r["doc_path"].rsplit("/", 1)[1], r["term"], r["tf"]) for r in rows}
