"""Nearest neighbours through a hierarchical k-means tree with best-bin-first search.

The tree is fitted on at most ``SAMPLE_ROWS`` vectors and indexes every vector.  A query opens leaves in the order in
which a priority queue of nodes reaches them.  How many leaves it opens is calibrated: up to ``CALIBRATION_QUERIES``
queries are also answered exactly, and the search widens until it would have found ``RECALL`` of those answers.

Neighbouring leaves are stored together in shelves of bounded size, and a query travels once to each shelf with the
leaves it opens there.  A leaf that exceeds a shelf is cut into blocks, so it may hold any share of the rows.  Of equal
vectors only the smallest ids can be among the nearest, so only those are searched.  Distances are Euclidean, in double
precision, on the original vectors; ties go to the smaller id.

Vectors that are null, empty, zero, or hold null or non-finite components take no part, nor do rows without an id or of
another length than most.  A repeated row counts once; a query id with two vectors gets a result for each.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcast.llm.stored import stored

SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 100
RECALL = 0.97
BRANCHES = 8
LEAF_SAMPLE = 40
SHELF_VALUES = 1 << 20
ASKED = 1024


class Tree(NamedTuple):
    """Centre of every node, its children (none: a leaf) and the number of each leaf."""

    centres: np.ndarray
    children: list[list[int]]


def fit_tree(vectors: np.ndarray, rounds: int = 8) -> Tree:
    """Split the vectors by k-means, and each part again, until parts are small."""
    random = np.random.default_rng(0)
    centres, children, waiting = [vectors.mean(axis=0)], [[]], [(0, vectors)]
    while waiting:
        node, own = waiting.pop()
        if len(own) <= LEAF_SAMPLE:
            continue
        means = own[random.choice(len(own), BRANCHES, replace=False)]
        for _ in range(rounds):
            part = nearest(own, means)
            used = np.unique(part)
            means = np.array([own[part == i].mean(axis=0) for i in used])
        part = nearest(own, means)
        used = np.unique(part)
        if len(used) < 2:
            continue
        for i in used:
            children[node].append(len(centres))
            waiting.append((len(centres), own[part == i]))
            centres.append(means[i])
            children.append([])
    return Tree(np.array(centres), children)


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def leaves_of(vectors: np.ndarray, tree: Tree) -> np.ndarray:
    """Leaf of each vector: down the tree by the nearest centre."""
    result = np.zeros(len(vectors), np.int64)
    waiting = [(0, np.arange(len(vectors)))]
    while waiting:
        node, rows = waiting.pop()
        result[rows] = node
        if tree.children[node] and len(rows):
            part = nearest(vectors[rows], tree.centres[tree.children[node]])
            waiting += [(child, rows[part == i]) for i, child in enumerate(tree.children[node])]
    return result


def best_bins(query: np.ndarray, tree: Tree, most: int) -> list[int]:
    """The first ``most`` leaves that a best-first descent from the root reaches."""
    queue, found = [(0.0, 0)], []
    while queue and len(found) < most:
        _, node = heapq.heappop(queue)
        own = tree.children[node]
        if own:
            for distance, child in zip(((tree.centres[own] - query) ** 2).sum(axis=1), own, strict=True):
                heapq.heappush(queue, (float(distance), child))
        else:
            found.append(node)
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long vectors as a matrix."""
    values = column.flatten()
    return values.to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def closest(query: np.ndarray, own_id: int, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the k nearest vectors with another id."""
    distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    distance[ids == own_id] = np.inf
    order = np.lexsort((ids, distance))[:k]
    order = order[np.isfinite(distance[order])]
    return order, distance[order]


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct rows (vec_id, embedding) that take part."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.where("vec_id is not null and embedding is not null").where(fine & some).select("vec_id", "embedding").distinct()
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("embedding") == (length[0].n if length else 0))


def in_blocks(rows: DataFrame, entry: Column, size: int, name: str) -> DataFrame:
    """Rows of a shelf packed into lists of about ``size``."""
    counts = rows.groupBy("shelf").agg(F.ceil(F.count("*") / size).alias("blocks"))
    return (rows.join(counts, "shelf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
            .groupBy("shelf", "block").agg(F.collect_list(entry).alias(name)).drop("block"))


def shelves_of(searched: DataFrame, nodes: int, size: int) -> np.ndarray:
    """Shelf of each leaf: runs of neighbouring leaves with about ``size`` vectors together."""
    counts = np.zeros(nodes, np.int64)
    for row in searched.groupBy("leaf").count().collect():
        counts[row.leaf] = row["count"]
    return (np.cumsum(counts) - counts) // size


def compared(asked: pa.Scalar, held: pa.Scalar, nodes: int, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Each query's id and vector checksum, and ids and distances of its k nearest in the leaves it opens.

    Products of matrices, whose rounding is far below the margin left, tell which vectors can be among the nearest.
    Distances come from the vectors themselves.
    """
    ids, leaf, points = (held.values.field("vec_id").to_numpy(), held.values.field("leaf").to_numpy(),
                         _matrix(held.values.field("embedding")))
    own, queries, leaves = (asked.values.field("vec_id").to_numpy(), _matrix(asked.values.field("embedding")),
                            asked.values.field("leaves"))
    lengths = (points**2).sum(axis=1)
    for i, query in enumerate(queries):
        opened = np.zeros(nodes, bool)
        opened[leaves[i].values.to_numpy()] = True
        rows = np.flatnonzero(opened[leaf] & (ids != own[i]))
        if len(rows) > k:
            rough = lengths[rows] - 2 * (points @ query)[rows]
            margin = 1e-10 * (lengths[rows].max() + query @ query)
            rows = rows[~(rough > np.partition(rough, k - 1)[k - 1] + margin)]
        order, distance = closest(query, own[i], ids[rows], points[rows], k)
        yield own[i], zlib.crc32(query.tobytes()), ids[rows][order], distance


def search(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The k nearest found of every query row: (query_id, rank, vec_id, score), rank from 1.

    ``vectors`` has vec_id and embedding; every row is a candidate for all queries but its own.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow().combine_chunks()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(_matrix(sample["embedding"].combine_chunks() if sample["embedding"].num_chunks != 1 else sample["embedding"].chunk(0)))
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = leaves_of(_matrix(batch.column("embedding")), shared.value)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    kind = rows.schema["embedding"].dataType.simpleString()
    searched = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
                      .mapInArrow(place, f"vec_id long, embedding {kind}, leaf long"))
    queries = rows.where(is_query)
    most = leaves_needed(searched, queries, tree, k, recall)

    nodes = len(tree.children)
    size = max(1, SHELF_VALUES // tree.centres.shape[1])
    shelves = spark.sparkContext.broadcast(shelves_of(searched, nodes, size))

    def shelve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("shelf", pa.array(shelves.value[batch.column("leaf").to_numpy()]))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, query in enumerate(_matrix(batch.column("embedding")) if batch.num_rows else ()):
                leaves = np.array(best_bins(query, shared.value, most))
                at = shelves.value[leaves]
                order = np.argsort(at, kind="stable")
                shelf, starts = np.unique(at[order], return_index=True)
                opened = pa.ListArray.from_arrays(np.append(starts, len(at)).astype(np.int32), pa.array(leaves[order]))
                again = batch.take(pa.array(np.full(len(shelf), row)))
                yield pa.RecordBatch.from_arrays([*again.columns, opened, pa.array(shelf)], [*again.schema.names, "leaves", "shelf"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, held in zip(batch.column("asked"), batch.column("held"), strict=True):
                own, vector, ids, distance = zip(*compared(asked, held, nodes, k), strict=True)
                counts = [len(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, counts)), pa.array(np.repeat(vector, counts)), pa.array(np.concatenate(ids)),
                     pa.array(np.concatenate(distance))], ["query_id", "vector", "vec_id", "score"])

    asked = in_blocks(queries.mapInArrow(route, f"vec_id long, embedding {kind}, leaves array<long>, shelf long"),
                      F.struct("vec_id", "embedding", "leaves"), ASKED, "asked")
    held = in_blocks(searched.mapInArrow(shelve, f"vec_id long, embedding {kind}, leaf long, shelf long"),
                     F.struct("vec_id", "embedding", "leaf"), size, "held")
    found = asked.join(held, "shelf").select("asked", "held").mapInArrow(compare, "query_id long, vector long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "vector").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def leaves_needed(searched: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Leaves that a search must open so that it finds the given share of exactly known answers."""
    asked = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).collect()
    points = np.array([row.embedding for row in asked], np.float64)
    ids = [row.vec_id for row in asked]

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, vectors, leaf = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding")), batch.column("leaf").to_numpy()
                for i, query in enumerate(points):
                    order, distance = closest(query, ids[i], own, vectors, k)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(order), i)), pa.array(own[order]),
                                                      pa.array(distance), pa.array(leaf[order])],
                                                     ["query", "vec_id", "score", "leaf"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    answers = (searched.mapInArrow(exact, "query long, vec_id long, score double, leaf long")
               .withColumn("rank", rank).where(F.col("rank") <= k).select("query", "leaf").collect())
    order = [{leaf: i + 1 for i, leaf in enumerate(best_bins(query, tree, len(tree.children)))} for query in points]
    needed = sorted(order[row["query"]][row.leaf] for row in answers)
    return needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1
