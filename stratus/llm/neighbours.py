"""Nearest neighbours by largest inner product, from balanced posting lists.

A sample of the vectors is halved again and again at the median, which gives lists of equal size,
each with a centroid. Every vector goes to the lists of its nearest centroids, to several where it
lies near a boundary. Centroids are searched through an in-memory graph, and a query visits the
lists whose centroids are not much farther away than the nearest; how much is measured on the
sample. Inner products become distances by one more coordinate that gives all vectors equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.settings import checkpoint_root


def _matrix(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return np.asarray(vectors.flatten(), float).reshape(len(vectors), -1)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest scores of each row, largest first."""
    k = min(k, scores.shape[1])
    top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), axis=1, kind="stable"), 1)


@dataclass(frozen=True)
class PostingLists:
    """Centroids, the graph that ties each to its nearest, and how far around a query to look."""

    length: float
    centroids: np.ndarray
    graph: np.ndarray
    width: int
    reach: float
    boundary: float = 1.1
    most_copies: int = 4

    def _level(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Vectors of equal length whose distances to queries order as their inner products."""
        norms = np.linalg.norm(x, axis=1)
        if query:
            return np.c_[x * (self.length / norms)[:, None], np.zeros(len(x))]
        return np.c_[x, np.sqrt(np.maximum(self.length**2 - norms**2, 0))]

    def _nearest(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids and their distances, nearest first, by walking the graph.

        The walk starts from centroids spread over all lists and goes on from the best found
        until a step brings nothing better.
        """
        squares, count = (self.centroids**2).sum(1), len(self.centroids)
        near = np.tile(np.unique(np.linspace(0, count - 1, max(width, 16)).astype(int)), (len(x), 1))
        beam = None
        while True:
            near = np.sort(near, axis=1)
            far = squares[near] - 2 * np.matmul(self.centroids[near], x[:, :, None])[:, :, 0]
            far[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
            best = _best(-far, width)
            found = np.take_along_axis(near, best, 1)
            if beam is not None and np.array_equal(found, beam) or near.shape[1] == count:
                return found, np.sqrt(np.maximum(np.take_along_axis(far, best, 1) + (x**2).sum(1)[:, None], 0))
            beam, near = found, np.concatenate([found, self.graph[found].reshape(len(x), -1)], axis=1)

    def lists(self, x: np.ndarray, query: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, list): the lists that keep a vector, or that a query visits."""
        width = min(len(self.centroids), self.width if query else self.most_copies)
        rows, found = [np.empty(0, int)], [np.empty(0, int)]
        for i in range(0, len(x), 256):
            near, far = self._nearest(self._level(x[i : i + 256], query), width)
            row, column = np.nonzero(np.isfinite(far) & (far <= (self.reach if query else self.boundary) * far[:, :1]))
            rows.append(row + i)
            found.append(near[row, column])
        return np.concatenate(rows), np.concatenate(found)


def fit(sample: np.ndarray, length: float, lists: int, neighbours: int = 20, recall: float = 0.97) -> PostingLists:
    """Place the centroids of balanced lists and measure how far queries must reach.

    ``length`` is the largest norm of any vector. Of rising widths and reaches the first is taken
    at which queries from the sample find the share ``recall`` of their nearest in the sample.
    """
    index = PostingLists(length, np.empty((0, 0)), np.empty((0, 0), int), lists, np.inf)
    full = index._level(sample, False)
    groups = [full]
    while len(groups) < lists and len(groups[0]) > 1:
        points = groups.pop(0)
        centred = points - points.mean(0)
        axis = centred[np.argmax((centred**2).sum(1))]
        for _ in range(8):
            axis = centred.T @ (centred @ axis)
            axis /= max(np.linalg.norm(axis), 1e-300)
        order = np.argsort(centred @ axis, kind="stable")
        groups += [points[order[len(order) // 2 :]], points[order[: len(order) // 2]]]
    centroids = np.array([g.mean(0) for g in groups])
    ties = _best(2 * centroids @ centroids.T - (centroids**2).sum(1), 17)
    index = replace(index, centroids=centroids, graph=ties)
    if len(centroids) == 1:
        return index
    kept = np.zeros((len(sample), len(centroids)), bool)
    kept[index.lists(sample, False)] = True
    asked = sample[:: max(1, len(sample) // 256)]
    nearest = _best(asked @ sample.T, neighbours + 1)
    width = 8
    while width < len(centroids):
        for reach in (1.0, 1.05, 1.1, 1.15, 1.2, 1.3, 1.5, np.inf):
            tried = replace(index, width=width, reach=reach)
            visited = np.zeros((len(asked), len(centroids)), bool)
            visited[tried.lists(asked, True)] = True
            if (kept[nearest] & visited[:, None]).any(2).mean() >= recall:
                return tried
        width *= 2
    return index


def _dealt(index: PostingLists, query: bool):
    """Give every vector a row per list."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, lists = index.lists(_matrix(batch.column("embedding")), query)
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int64()), *taken.columns], ["list", *taken.schema.names])

    return deal


def _nearest_of(q: np.ndarray, x: np.ndarray, nodes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, node and score of the ``k`` best rows of ``x`` for each query; of equal scores, the smaller nodes.

    The first product only tells which rows can be among the best; these are scored again, alike
    for all, so that equal vectors of numbers get equal scores.
    """
    rough = q @ x.T
    last = np.partition(rough, -min(k, len(x)), axis=1)[:, -min(k, len(x))]
    slack = 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
    rows, columns = np.nonzero(rough >= (last - slack)[:, None])
    scores = np.concatenate([np.einsum("nd,nd->n", q[rows[i : i + 65536]], x[columns[i : i + 65536]]) for i in range(0, len(rows), 65536)])
    order = np.lexsort((nodes[columns], -scores, rows))
    rows = rows[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], nodes[columns[order]][kept], scores[order][kept]


def _search(postings: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of one piece of a list for each query that visits it."""
    found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    if len(postings) and len(queries):
        x, q = _matrix(postings["embedding"]), _matrix(queries["embedding"])
        nodes, asked = np.asarray(postings["node"]), np.asarray(queries["node"])
        parts = []
        for i in range(0, len(q), 256):
            rows, near, scores = _nearest_of(q[i : i + 256], x, nodes, k)
            parts.append((asked[i : i + 256][rows], near, scores))
        found = [np.concatenate(c) for c in zip(*parts, strict=True)]
    return pa.table(dict(zip(("query", "near", "score"), map(pa.array, found), strict=True)))


def _pieces(rows: DataFrame, most: int, name: str) -> DataFrame:
    """How many pieces of about ``most`` rows each list is cut into."""
    return rows.groupBy("list").agg(F.ceil(F.count("*") / most).cast("long").alias(name))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, sample_rows: int = 16_384, list_rows: int = 1_024, most_lists: int = 4_096, piece_rows: int = 16_384) -> DataFrame:
    """Columns ``query_id, rank, vec_id, score``: the ``k`` nearest found of each query, best first.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` tells which rows ask. Nearness is
    the largest inner product in double precision; ties go to the smaller ``vec_id``, and a query
    never finds its own. With at most ``k`` others all are found. Vectors that are NULL, zero,
    hold NULL or non-finite components or are of another than the commonest length take no part.
    Repeated rows count once; a ``vec_id`` with several vectors is searched with each.

    Centroids are fitted on about ``sample_rows`` vectors, the only ones that reach the driver;
    every vector is indexed. Equal vectors are indexed once, with their ``k + 1`` smallest ids,
    of which the result can't need more. Lists, and the queries that visit one, are cut into
    pieces of about ``piece_rows``, so no list decides a task's size.
    """
    checkpoint_root(vectors.sparkSession)
    sound = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")).where(sound & F.col("vec_id").isNotNull())
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    common = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.sqrt(F.max(square)).alias("length")).orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == common["size"])
    order = Window.partitionBy("embedding").orderBy("vec_id")
    first = rows.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= k + 1)
    distinct = first.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.collect_set("vec_id").alias("ids")).checkpoint()
    asking = rows.where("asks").select("embedding", F.col("vec_id").alias("query_id")).distinct().join(distinct.drop("ids"), "embedding").select("query_id", "node", "embedding").checkpoint()

    total = distinct.count()
    share = int(min(1.0, sample_rows / total) * 2**32)
    sample = distinct.where(F.pmod(F.xxhash64("embedding"), F.lit(2**32)) < share).select("embedding").toArrow()
    if not len(sample):
        sample = distinct.select("embedding").limit(1).toArrow()
    index = fit(_matrix(sample["embedding"]), common["length"], min(most_lists, total // list_rows + 1), k)

    schema = "list long, node long, embedding array<double>"
    postings = distinct.select("node", "embedding").mapInArrow(_dealt(index, False), schema).checkpoint()
    queries = asking.dropDuplicates(["node"]).select("node", "embedding").mapInArrow(_dealt(index, True), schema).checkpoint()
    cut = F.broadcast(_pieces(postings, piece_rows, "parts").join(_pieces(queries, piece_rows, "shares"), "list"))
    part, share_ = F.pmod(F.xxhash64("node"), F.col("parts")), F.pmod(F.xxhash64("node"), F.col("shares"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = postings.join(cut, "list").select("list", part.alias("part"), every("shares").alias("share"), "node", "embedding")
    right = queries.join(cut, "list").select("list", every("parts").alias("part"), share_.alias("share"), "node", "embedding")
    keys = ("list", "part", "share")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(lambda a, b: _search(a, b, k + 1), "query long, near long, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "near")
    near = found.groupBy("query", "near").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    named = near.join(distinct.select(F.col("node").alias("near"), "ids"), "near").select("query", "score", F.explode("ids").alias("vec_id"))
    final = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    answers = asking.select("query_id", F.col("node").alias("query")).join(named, "query").where("query_id != vec_id")
    return answers.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
