"""Ranking documents for many queries by an exact search of sparse ball trees.

Scores follow BM25 in whole numbers: a query is a vector of term counts, a document a vector of what
each of its terms adds to a score, and the score is their inner product. Documents are grouped into
balls, each inside a larger one. No document of a ball scores more than the ball's centre plus what
its radius allows, so a search opens the balls from the most promising one down and stops at the
first that can't reach the ranking any more. Bounds are rounded up, and documents are scored in
integers: the ranking is exact.

A ball has two kinds of radius. The usual one, over all terms at once, bounds scores by the
Cauchy-Schwarz inequality; it is tight for groups of like documents, but most of the distance between
two texts lies in terms that a query doesn't ask for. So a ball also keeps a radius per term: how far
any of its documents lies above the centre there. The lower of both bounds counts.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.text import text_slices
from stratus.settings import checkpoint_root

# Bytes of terms: digits, letters and everything beyond ASCII. A-Z fold to a-z, other bytes to a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Relative error allowed for in bounds, far above that of double precision over any vector here.
_MARGIN = 1e-9


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a text column in order, and the row each belongs to. NULL has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    folded = pa.py_buffer((data.to_pybytes() if data else b"").translate(_FOLD))
    texts = pa.LargeStringArray.from_buffers(len(texts), offsets, folded, None, 0, texts.offset)
    parts = pc.split_pattern(texts, " ")
    terms, rows = parts.flatten(), pc.list_parent_indices(parts)
    filled = pc.greater(pc.binary_length(terms), 0)
    return terms.filter(filled), np.asarray(rows.filter(filled))


def document_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Columns ``doc_id, n_terms, terms, counts``: how often each document holds each vocabulary term.

    ``n_terms`` counts all terms of the whole text, in the vocabulary or not.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            terms, rows = split_terms(part.column("text"))
            known = pc.index_in(terms, value_set=vocabulary)
            held = np.asarray(known.is_valid())
            keys = rows[held] * len(vocabulary) + np.asarray(known.drop_null()).astype(np.int64)
            keys, counts = np.unique(keys, return_counts=True)
            owners, terms = np.divmod(keys, max(1, len(vocabulary)))
            offsets = pa.array(np.searchsorted(owners, np.arange(part.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()),
                    pa.array(np.bincount(rows, minlength=part.num_rows), pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
                ],
                ["doc_id", "n_terms", "terms", "counts"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


@dataclass(frozen=True)
class Weights:
    """What turns term counts into parts of a score, from statistics of all documents."""

    of_terms: np.ndarray
    documents: int
    all_terms: int

    @staticmethod
    def of(counted: DataFrame, n_terms: int) -> Weights:
        """Count documents and terms in Spark; only one number a vocabulary term reaches the driver."""
        documents, total = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
        df = np.zeros(n_terms)
        df[held["term"].to_numpy(int)] = held["count"]
        return Weights(np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64), documents, total)

    def parts(self, n_terms: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What one occurrence of a term in a query adds to the score of a document that holds it."""
        length = 75 + 25 * n_terms * self.documents // self.all_terms
        return self.of_terms[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length))


@dataclass
class Vectors:
    """Sparse vectors: vector ``i`` has ``values[starts[i]:starts[i + 1]]`` in ``terms`` there. None is empty."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, order: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[order]
        starts = np.r_[0, np.cumsum(sizes)]
        at = np.arange(starts[-1]) + np.repeat(self.starts[:-1][order] - starts[:-1], sizes)
        return Vectors(self.ids[order], starts, self.terms[at], self.values[at])


class BallTree:
    """Balls of vectors, halved until they hold few. Ball ``i`` contains balls ``2i + 1`` and ``2i + 2``.

    With very many dimensions halving ends earlier, so that centres don't take more than ``most_cells``.
    """

    def __init__(self, vectors: Vectors, dimensions: int, leaf: int = 16, most_cells: int = 1 << 22) -> None:
        halvings = np.log2(max(1, min(len(vectors.ids) / leaf, most_cells / dimensions)))
        self.depth = int(np.ceil(halvings))
        edges = np.array([0, len(vectors.ids)])
        centres, radii = [], []
        for level in range(self.depth + 1):
            sizes = np.diff(edges)
            balls = np.repeat(np.arange(len(sizes)), sizes)
            owners = np.repeat(np.arange(len(vectors.ids)), np.diff(vectors.starts))
            places, values = balls[owners] * dimensions + vectors.terms, vectors.values.astype(float)
            centre = np.bincount(places, values, len(sizes) * dimensions) / np.repeat(np.maximum(sizes, 1), dimensions)
            centre_square = np.einsum("ij,ij->i", *[centre.reshape(len(sizes), dimensions)] * 2)[balls]
            square = np.add.reduceat(values**2, vectors.starts[:-1])
            mixed = np.add.reduceat(values * centre[places], vectors.starts[:-1])
            away = np.maximum(square - 2 * mixed + centre_square, 0) + _MARGIN * (square + centre_square)
            radius = np.zeros(len(sizes))
            np.maximum.at(radius, balls, np.sqrt(away))
            centres.append(centre.reshape(len(sizes), dimensions))
            radii.append(radius)
            if level < self.depth:
                # Halve each ball along the line from its centre to its farthest vector.
                far = np.lexsort((away, balls))[np.maximum(edges[1:] - 1, 0)]
                towards = -centre
                for ball, vector in enumerate(far):
                    mine = slice(vectors.starts[vector], vectors.starts[vector + 1])
                    towards[ball * dimensions + vectors.terms[mine]] += vectors.values[mine]
                along = np.add.reduceat(values * towards[places], vectors.starts[:-1])
                vectors = vectors.take(np.lexsort((along, balls)))
                edges = np.sort(np.r_[edges, edges[:-1] + sizes // 2])
        self.vectors, self.edges = vectors, edges
        self.centres, self.radii = np.concatenate(centres), np.concatenate(radii)
        # A vector lacks most terms, so its distance above the centre is at least minus the centre there.
        above = [-centres[-1]]
        np.maximum.at(above[0].reshape(-1), places, values - centre[places])
        for inner, outer in zip(centres[:0:-1], centres[-2::-1]):
            above.insert(0, (above[0] + inner).reshape(len(outer), 2, dimensions).max(1) - outer)
        self.term_radii = np.concatenate(above)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that any vector of each ball (column) can score for each query (row)."""
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        reach = np.minimum(lengths[:, None] * self.radii, queries @ self.term_radii.T)
        middle = queries @ self.centres.T
        return middle + reach + _MARGIN * (middle + np.abs(reach)) + 1

    def search(self, query: np.ndarray, bounds: np.ndarray, best: Ranking) -> None:
        """Put into ``best`` every vector that belongs there, opening balls best first."""
        first_leaf, queue = 2**self.depth - 1, [(-bounds[0], 0)]
        while queue:
            bound, ball = heapq.heappop(queue)
            if -bound < best.least:
                return
            if ball < first_leaf:
                for inner in (2 * ball + 1, 2 * ball + 2):
                    heapq.heappush(queue, (-bounds[inner], inner))
                continue
            first, last = self.edges[ball - first_leaf : ball - first_leaf + 2]
            if first < last:
                starts = self.vectors.starts[first : last + 1]
                inside = slice(starts[0], starts[-1])
                scores = np.add.reduceat(query[self.vectors.terms[inside]] * self.vectors.values[inside], starts[:-1] - starts[0])
                best.add(self.vectors.ids[first:last], scores)


class Ranking:
    """The ``k`` highest positive scores met so far; of equal scores, the smaller ids."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, 1
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        ids, scores = np.r_[self.ids, ids[good]], np.r_[self.scores, scores[good]]
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def _search(counted: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], weights: Weights, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query; the ranking so far prunes later trees."""
    dimensions = len(weights.of_terms)

    def trees(batches: Iterator[pa.RecordBatch], most_values: int = 1 << 19) -> Iterator[BallTree]:
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column("terms")), 0))
            sizes = np.asarray(pc.list_value_length(batch.column("terms")), np.int64)
            slices = np.cumsum(sizes) // most_values
            for number in np.unique(slices):
                part = batch.slice(*(lambda rows: (rows[0], len(rows)))(np.flatnonzero(slices == number)))
                own = np.asarray(pc.list_value_length(part.column("terms")), np.int64)
                terms, counts = (np.asarray(part.column(c).flatten(), np.int64) for c in ("terms", "counts"))
                values = weights.parts(np.repeat(np.asarray(part.column("n_terms")), own), terms, counts)
                yield BallTree(Vectors(np.asarray(part.column("doc_id")), np.r_[0, np.cumsum(own)], terms, values), dimensions)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros((len(queries), dimensions), np.int64)
        for row, (_, terms, counts) in enumerate(queries):
            dense[row, terms] = counts
        best = [Ranking(k) for _ in queries]
        for tree in trees(batches):
            bounds = tree.bounds(dense.astype(float))
            for row, ranking in enumerate(best):
                tree.search(dense[row], bounds[row], ranking)
        sizes = [len(ranking.ids) for ranking in best]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.array([item for item, _, _ in queries], np.int64), sizes)),
                pa.array(np.concatenate([ranking.ids for ranking in best])),
                pa.array(np.concatenate([ranking.scores for ranking in best])),
            ],
            ["item_id", "doc_id", "score"],
        )

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def _best(found: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def blocks(items: DataFrame, most_bytes: int, most_items: int = 500) -> Iterator[list[tuple[int, str]]]:
    """The queries in blocks of about ``most_bytes`` of text, so that a block fits every task."""
    block, size = [], 0
    for row in items.orderBy("item_id").toLocalIterator():
        if block and (size + len(row.text) > most_bytes or len(block) == most_items):
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = 1 << 17) -> DataFrame:
    """The ``k`` documents (``doc_id, text``) that score highest for each item (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``: scores above 0 only, equal ones by ascending doc_id, so
    an item can have fewer rows, or none. Terms are runs of letters, digits and characters beyond
    ASCII, A-Z in lower case; an item's repeated terms count repeatedly. NULL and empty texts have no
    terms, rows without an id take no part, and equal item rows count once; an item id with several
    texts asks for all of their terms together. Repeated document rows are documents of their own.

    Items are searched in blocks of about ``block_bytes`` of text. Each block reads the documents
    once and keeps, on the shared checkpoint folder, only how often they hold the block's terms.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    asked = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    asked = asked.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in blocks(asked, block_bytes):
        terms, rows = split_terms(pa.array([text for _, text in block], pa.string()))
        vocabulary = pc.unique(terms)
        if not len(vocabulary):
            continue
        numbers = np.asarray(pc.index_in(terms, value_set=vocabulary))
        queries = []
        for row, (item, _) in enumerate(block):
            counts = Counter(numbers[rows == row].tolist())
            queries.append((item, np.array(list(counts), np.int64), np.array(list(counts.values()), np.int64)))
        counted = document_terms(docs.where("doc_id is not null"), vocabulary).checkpoint()
        found = found.union(_search(counted, queries, Weights.of(counted, len(vocabulary)), k))
    shards = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    few = _best(found.withColumn("shard", shards), k, "item_id", "shard")
    return _best(few, k, "item_id").select("item_id", "rank", "doc_id", "score")
