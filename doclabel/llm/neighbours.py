"""Nearest neighbours by balanced posting lists.

Centroids are fitted on a bounded sample with a penalty on crowded clusters, so
that their posting lists are about equally long.  Every vector goes to its nearest
list, and to others whose centroid is almost as near, so that vectors at a boundary
are found from both sides.  Centroids are searched through a graph that links each
with its neighbours, held in memory by every task.  A query reads the lists whose
centroid is within a ratio of its nearest one's distance.

Equal vectors are gathered first: of each, no more than the wanted number of ids
plus one can appear in an answer, and equal queries are answered once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doclabel.llm.stages import staged
from doclabel.sources.tables import read_table

# About how many vectors the centroids are fitted on, chosen by hash.
SAMPLE = 20_000
LIST_LENGTH = 400
MAX_LISTS = 1_000
COPIES = 4  # lists that may hold a vector
BOUNDARY_RATIO = 1.1
# Lists that a query may read: a share of all, as a near vector can lie in more of them the more there are.
QUERY_LISTS = 48
QUERY_SHARE = 0.12
QUERY_RATIO = 1.6
GRAPH_LINKS = 16
BEAM = 64


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1)[None] - 2 * x @ y.T, 0)


@dataclass
class CentroidGraph:
    """Centroids, and for each the nearest others and a few far ones."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidGraph:
        n = len(centroids)
        near = np.argsort(_squares(centroids, centroids), axis=1, kind="stable")[:, : GRAPH_LINKS + 1]
        far = (np.arange(n)[:, None] + np.array([1, n // 7 + 1, n // 3 + 1, n // 2 + 1])[None]) % n
        return cls(centroids, np.concatenate([near, far], axis=1))

    def search(self, x: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, distances) of about the nearest ``wanted`` centroids, nearest first; -1 pads."""
        found_ids, found = [], []
        width = min(max(BEAM, wanted), len(self.centroids))
        for part in np.array_split(x, len(x) // 256 + 1):
            rows = np.arange(len(part))[:, None]
            distance = np.full((len(part), len(self.centroids)), np.inf)
            beam = np.broadcast_to(np.linspace(0, len(self.centroids) - 1, min(8, width)).astype(int), (len(part), min(8, width)))
            opened = np.zeros(distance.shape, dtype=bool)
            while True:
                fresh = ~opened[rows, beam]
                if not fresh.any():
                    break
                row, column = np.nonzero(fresh)
                opened[row, beam[row, column]] = True
                targets = self.links[beam[row, column]]
                pairs = np.unique((row[:, None] * len(self.centroids) + targets).ravel())
                r, c = np.divmod(pairs, len(self.centroids))
                new = np.isinf(distance[r, c])
                r, c = r[new], c[new]
                distance[r, c] = np.square(part[r] - self.centroids[c]).sum(1)
                beam = np.argpartition(distance, width - 1, axis=1)[:, :width]
                # Places never reached stand at infinity and lead nowhere.
                opened |= np.isinf(distance)
            order = np.argsort(distance, axis=1, kind="stable")[:, :wanted]
            found.append(np.sqrt(distance[rows, order]))
            found_ids.append(np.where(np.isinf(found[-1]), -1, order))
        return np.concatenate(found_ids), np.concatenate(found)


def balanced_centroids(sample: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """k-means whose assignment charges for crowded clusters."""
    random = np.random.default_rng(7)
    centroids = sample[random.choice(len(sample), n, replace=False)].copy()
    charge = np.zeros(n)
    for _ in range(rounds):
        squares = _squares(sample, centroids)
        nearest = (squares + charge).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=n)
        scale = squares[np.arange(len(sample)), nearest].mean()
        charge += 0.1 * scale * (sizes * n / len(sample) - 1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        centroids[sizes == 0] = sample[random.choice(len(sample), int((sizes == 0).sum()))]
    return centroids


def _lists(vectors: DataFrame, graph: CentroidGraph, most: int, ratio: float) -> DataFrame:
    """``vectors`` (id, vector) once for each list whose centroid is within ``ratio`` of the nearest."""

    def choose(frames):
        for frame in frames:
            if len(frame):
                ids, distance = graph.search(np.stack(frame["vector"]), most)
                keep = (ids >= 0) & (distance <= ratio * distance[:, :1] + 1e-12)
                row, column = np.nonzero(keep)
                yield frame.iloc[row].assign(list=ids[row, column])

    return vectors.mapInPandas(choose, "id long, vector array<double>, list long")


def _nearest(k: int):
    """Function giving the ``k`` nearest members of a list to each query at it."""

    def search(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(members):
            y, ids = np.stack(members["vector"]), members["id"].to_numpy()
            for start in range(0, len(queries), 256):
                part = queries.iloc[start : start + 256]
                x = np.stack(part["vector"])
                rough = _squares(x, y)
                bar = np.partition(rough, min(k, len(y)) - 1, axis=1)[:, min(k, len(y)) - 1]
                row, column = np.nonzero(rough <= bar[:, None] * (1 + 1e-9) + 1e-9)
                exact = np.sqrt(np.square(x[row] - y[column]).sum(axis=1))
                found = pd.DataFrame({"query": part["id"].to_numpy()[row], "id": ids[column], "score": exact})
                found = found.sort_values(["query", "score", "id"], kind="stable")
                out.append(found.groupby("query").head(k))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "id": [], "score": []})

    return search


def nearest_neighbours(embeddings: DataFrame, is_query: F.Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows found for each query row.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Rows take no part whose id or vector is null, or whose vector is all zero, has
    null or non-finite components, or another length than most.  Distance is
    Euclidean in double precision; ties go to the smaller id.
    """
    usable = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x != 0)"
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.expr("transform(embedding, x -> double(x) + 0D)").alias("vector"), is_query.alias("asks")
    ).where(usable)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return rows.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        ).where("false")
    rows = rows.where(F.size("vector") == sizes["size"]).withColumn("key", F.xxhash64("vector"))
    rows = staged(rows.dropDuplicates(["vec_id", "key"]), "vectors")
    # Of equal vectors, only the smallest ids can be among the answers.
    smallest = Window.partitionBy("key", "vector").orderBy("vec_id")
    members = rows.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    distinct = staged(members.where("place = 1").select(F.col("vec_id").alias("id"), "key", "vector"), "distinct-vectors")
    # A distinct vector goes by its smallest id, which also settles ties.
    members = members.join(distinct.select("id", "key", "vector"), ["key", "vector"]).select("id", "vec_id")
    members = staged(members, "equal-vectors")
    distinct = distinct.select("id", "vector")

    n = distinct.count()
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / n) * (1 << 30)) + 1
    sample = [r["vector"] for r in distinct.where(share).collect()] or [distinct.first()["vector"]]
    sample = np.stack(sample)
    n_lists = int(min(MAX_LISTS, max(1, n // LIST_LENGTH), len(sample)))
    graph = CentroidGraph.build(balanced_centroids(sample, n_lists))
    # Lists of more vectors than centroids can keep short are divided by id.
    parts = max(1, n // (n_lists * LIST_LENGTH * 4))
    questions = rows.where("asks").select(F.col("key").alias("id"), "vector").dropDuplicates(["id"])
    questions = _lists(questions, graph, max(QUERY_LISTS, int(QUERY_SHARE * n_lists)), QUERY_RATIO)
    questions = questions.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    members_by_list = _lists(distinct, graph, COPIES, BOUNDARY_RATIO).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    found = (
        questions.groupBy("list", "part")
        .cogroup(members_by_list.groupBy("list", "part"))
        .applyInPandas(_nearest(k + 1), "query long, id long, score double")
    )
    by_score = Window.partitionBy("query").orderBy("score", "id")
    found = found.dropDuplicates(["query", "id"]).withColumn("n", F.row_number().over(by_score))
    found = staged(found.where(F.col("n") <= k + 1).select("query", "id", "score"), "near-vectors")
    answers = found.join(members, "id")
    answers = answers.withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    ).where(F.col("rank") <= k + 1)
    # One list of answers for each distinct query vector, without the query's own id.
    answers = answers.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("key").alias("query"))
    return (
        asked.join(answers, "query")
        .select("query_id", F.expr(f"slice(filter(near, a -> a.vec_id != query_id), 1, {k})").alias("near"))
        .select("query_id", F.posexplode("near").alias("place", "answer"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "answer.vec_id", "answer.score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows of ``embeddings`` for each id divisible by 100."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
