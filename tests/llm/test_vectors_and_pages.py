"""Neighbour search against brute force, and URL verdicts, with rows made up for the tests."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from doclabel.llm import neighbours, personal_data, url_filter


def test_neighbours_match_brute_force(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(12, 16))
    vectors = (centres[r.integers(0, 12, 3000)] + 0.4 * r.normal(size=(3000, 16))).astype(np.float32)
    vectors[500:900] = vectors[0]  # many equal rows
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    rows += [(9000, None, 0), (9100, [0.0] * 16, 0), (9200, [float("nan")] * 16, 0), (9300, [None] * 16, 0), (9400, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).toPandas()
    exact, hits = vectors.astype(float), 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(np.square(exact - exact[q]).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        mine = found[found["query_id"] == q].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11))
        assert np.array_equal(mine["score"], distance[mine["vec_id"]])
        hits += len(set(order) & set(mine["vec_id"]))
    assert hits >= 0.9 * 300 and found["query_id"].nunique() == 30
    assert neighbours.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_url_rules_and_odd_urls(spark):
    urls = {
        "https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", "com/de/", "block"),
        "http://x.com/fr/?a=http://b.org/": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://org": ("org", "", None, None),
        "no scheme.org/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    table = spark.createDataFrame([(i, u, "kept out") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.judge_pages(table).collect()}
    assert len(found) == len(urls)
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict in ({verdict} if verdict else {"allow", "block"})
    assert url_filter.judge_pages(table.where("false")).count() == 0


def test_equally_near_vectors_are_ranked_by_id(spark):
    corners = [(i, [1.0] + [float(i == j) for j in range(1, 64)]) for i in range(1, 64)]
    rows = spark.createDataFrame([*corners, (100, [1.0] + [0.0] * 63)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") == 100).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == list(range(1, 11))


def test_addresses_may_hold_hyphens_before_the_at_sign(spark):
    text = "first-last@b.org a-b.c@d-e.f.g x_y%z+q-@h.io .a@b.c a@b a@b.c."  # made up for the test
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    expected = ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer(pattern, text))
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert personal_data.find_personal_data(rows).first()["spans"] == expected
