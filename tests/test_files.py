"""Reading corpus trees and stored model trees from files (made-up content)."""

from __future__ import annotations

import os

from doclabel.sources.export import write_named_files
from doclabel.sources.files import read_corpus_tree, read_document_folder, read_model_tree, read_vector_tree
from doclabel.sources.stored import stored_counts, stored_mass, stored_vectors


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_corpus_tree(spark, tmp_path):
    root = str(tmp_path / "input")
    _write(root, "train/A/a.txt", b"wool\r\nwheat\r\n")
    _write(root, "train/B b/2+3.txt", "café x".encode())
    _write(root, "test/A/w%20x.txt", b"coal")
    _write(root, "test/A/empty.txt", b"")
    _write(root, "train/A/.a.txt.crc", b"junk")
    _write(root, "train/A/_tmp.a.txt", b"junk")
    got = {r.doc_path: (r.split, r.label, r.file_name, r.text) for r in read_corpus_tree(spark, root).collect()}
    assert got == {
        "train/A/a.txt": ("train", "A", "a.txt", "wool\r\nwheat\r\n"),
        "train/B b/2+3.txt": ("train", "B b", "2+3.txt", "café x"),
        "test/A/w%20x.txt": ("test", "A", "w%20x.txt", "coal"),
    }
    listing = spark.createDataFrame([(p,) for p in list(got) + ["test/A/empty.txt"]], "doc_path string")
    with_empty = {r.doc_path: r.text for r in read_corpus_tree(spark, root, listing).collect()}
    assert with_empty["test/A/empty.txt"] == ""


def test_model_and_vector_trees(spark, tmp_path):
    root = str(tmp_path / "tree")
    _write(root, "output/A/part-r-00000", b'"q\t3\na\\b\t2\nbad line\n')
    _write(root, "output/A/part-r-00001", b"zz\t1\n")
    _write(root, "output/B/part-r-00000", b"x\t4\r\n")
    _write(root, "output/vocabulary/A/part-r-00000", b"12\n")
    _write(root, "output/test/A/d1.txt/part-r-00000", b"a\\b\t1\nx\t2\n")
    lines = read_model_tree(spark, root)
    counts = sorted(tuple(r) for r in stored_counts(lines).collect())
    assert counts == [("A", '"q', 3), ("A", "a\\b", 2), ("A", "zz", 1)]
    assert [tuple(r) for r in stored_mass(lines).collect()] == [("A", 12, 1)]
    numbered = {(r.file_path, r.line_no): r.line for r in lines.collect()}
    assert numbered[("output/A/part-r-00000", 3)] == "bad line"
    assert numbered[("output/B/part-r-00000", 1)] == "x\t4\r"
    vectors = sorted(tuple(r) for r in stored_vectors(read_vector_tree(spark, root)).collect())
    assert vectors == [("A", "d1.txt", "a\\b", 1), ("A", "d1.txt", "x", 2)]


def test_legacy_layout_round_trip(spark, sf_small, tmp_path):
    from doclabel.plans import maintenance_jobs, pair_jobs

    out = str(tmp_path / "export")
    maintenance_jobs.export_legacy_layout(spark, sf_small, out_dir=out)
    tree = f"{out}/tree"
    lines = read_model_tree(spark, tree)
    counts = sorted(tuple(r) for r in stored_counts(lines).collect())
    assert counts == sorted(tuple(r) for r in pair_jobs.train_model(spark, sf_small).collect())
    mass = {r.label: r.mass for r in stored_mass(lines).collect()}
    stats = {r.label: r.n_lines for r in pair_jobs.class_mass(spark, sf_small).collect()}
    assert mass == stats
    table = spark.read.parquet(f"{tree}/lines")
    assert table.where("file_path like 'output/test/%'").count() > 0


def test_document_folder_leaves_the_file_names_to_the_tasks(spark, tmp_path):
    root = str(tmp_path / "folder")
    for i in range(300):
        _write(root, f"input/{'train' if i % 3 else 'test'}/L{i % 2}/document-{i:03}.txt", b"coal\n" * (i % 5))
    _write(root, "input/unsorted/L0/x.txt", b"coal")
    docs = read_document_folder(spark, root)
    got = {r.doc_path: r.text for r in docs.collect()}
    assert got == {
        f"input/{'train' if i % 3 else 'test'}/L{i % 2}/document-{i:03}.txt": "coal\n" * (i % 5) for i in range(300)
    }
    # Neither the plan nor a file index of the driver holds the names of the files.
    assert "document-" not in docs._jdf.queryExecution().toString()
    assert len(docs.inputFiles()) == 0


def test_files_of_exact_names_are_written_by_the_tasks(spark, tmp_path, monkeypatch):
    rows = [(f"output/{'é 1+%20' if i % 2 else 'B'}/part-r-{i % 7:05}", i, f"t{i}\t{i}") for i in range(500)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")

    def one_by_one(*_):
        raise AssertionError("the files pass through the driver one by one")

    monkeypatch.setattr(type(lines), "toLocalIterator", one_by_one)
    write_named_files(lines, f"file://{tmp_path}/tree", f"file://{tmp_path}/staging")
    found = {str(f.relative_to(tmp_path / "tree")): f.read_text() for f in (tmp_path / "tree").rglob("*") if f.is_file()}
    assert found == {path: "".join(f"{line}\n" for p, _, line in rows if p == path) for path, _, _ in rows}
