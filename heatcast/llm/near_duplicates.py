"""Near-duplicate documents through a multi-index Hamming join of b-bit MinHash signatures.

A document's set holds its distinct shingles of consecutive words (A-Z lower-cased; a shorter text is one shingle).
Its signature has ``CHUNKS * CHUNK`` symbols of 16 bits.  Listing each chunk with each of its symbols masked finds every
pair with at most one difference in some chunk: all that differ in fewer than ``2 * CHUNKS`` symbols, and most others.
Pairs further apart than six standard deviations from the expected distance are not compared in full.  Both together
miss a pair with a similarity of 0.85 about once in 5 million, one with exactly 0.8 about once in 350,000.  Every link
is confirmed on full sets.

Equal sets are merged first.  Each set is then compared with a leader of its buckets.  Sets that share buckets form
families; within a family, sets that are still in different components are compared block by block, first by size and
signature, then in full.  Only links leave a block, so a group of copies never turns into all its pairs.

Texts that are null or without words have an empty set and no links.  Repeated rows and repeated ids are rows of their
own that share their set's component; extra columns are never read.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatcast.llm.components import components
from heatcast.llm.stored import stored
from heatcast.llm.words import Words, mix, pieces, words_of

CHUNKS, CHUNK = 12, 6
SYMBOLS = CHUNKS * CHUNK
FAMILY_BLOCK = 250
_RANDOM = np.random.default_rng(11)
_SEEDS = _RANDOM.integers(1, 2**63, SYMBOLS, dtype=np.uint64)
_FACTORS = _RANDOM.integers(1, 2**63, SYMBOLS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one after another, and where each text's begin."""
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    counts = np.diff(words.starts)
    room = np.repeat(words.starts[1:], counts) - np.arange(len(words.hashes))
    hashes = np.zeros(len(words.hashes), np.uint64)
    for i in range(size):
        hashes = mix(hashes + np.where(room > i, padded[i : i + len(hashes)], np.uint64(i)))
    last = np.maximum(words.starts[1:] - size + 1, words.starts[:-1] + (counts > 0))
    sets = [np.unique(hashes[a:b]) for a, b in zip(words.starts[:-1], last, strict=True)]
    return np.concatenate([*sets, hashes[:0]]), np.cumsum([0, *map(len, sets)])


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Low 16 bits of ``SYMBOLS`` independent minima of each non-empty set."""
    result = np.empty((len(starts) - 1, SYMBOLS), np.uint16)
    for i in range(SYMBOLS):
        values = ((shingles ^ _SEEDS[i]) * _FACTORS[i]) >> np.uint64(20)
        result[:, i] = np.minimum.reduceat(values, starts[:-1]) & np.uint64(0xFFFF)
    return result


def set_ids(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit id for each distinct set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    return mix(sums[starts[1:]] - sums[starts[:-1]]).view(np.int64)


def described(docs: DataFrame, size: int) -> DataFrame:
    """Set of every row as (doc_id, n_shingles, node, signature); node is null for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            shingles, starts = shingle_sets(words_of(batch.column("text")), size)
            counts = np.diff(starts)
            full = counts > 0
            marks = np.full(len(counts), None, object)
            if full.any():
                marks[full] = [x.tobytes() for x in signatures(shingles, np.append(starts[:-1][full], starts[-1]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(set_ids(shingles, starts), mask=~full),
                 pa.array(marks, pa.binary())], ["doc_id", "n_shingles", "node", "signature"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_shingles long, node long, signature binary")


def masked_chunks(sets: DataFrame) -> DataFrame:
    """Every chunk of every signature with each symbol masked in turn, as (bucket, node)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 5000) for i in range(0, batch.num_rows, 5000)):
                marks = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16)
                marks = marks.reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
                for masked in range(CHUNK):
                    rest = [i for i in range(CHUNK) if i != masked]
                    bucket = sum(marks[:, :, i] << np.uint64(16 * place) for place, i in enumerate(rest))
                    bucket = mix(bucket + np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(masked))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket.ravel().view(np.int64)),
                         pa.array(np.repeat(part.column("node").to_numpy(), CHUNKS))], ["bucket", "node"])

    return sets.select("node", "signature").mapInArrow(run, "bucket long, node long")


def near_signatures(pairs: DataFrame, sets: DataFrame, most: int) -> DataFrame:
    """The pairs (a, b) whose signatures differ in at most ``most`` symbols."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, SYMBOLS)
                           for c in ("left", "right"))
            yield batch.select(["a", "b"]).filter(pa.array((left != right).sum(axis=1) <= most))

    marks = sets.select("node", "signature")
    return (pairs.join(marks.toDF("a", "left"), "a").join(marks.toDF("b", "right"), "b").select("a", "b", "left", "right")
            .mapInArrow(run, "a long, b long"))


def links_across(placed: DataFrame, sets: DataFrame, known: DataFrame, most: int, percent: int) -> DataFrame:
    """Components (a, b) that a link within their family joins; ``known`` has the full sets.

    ``placed`` has family, node and component.  A family of any size is cut into blocks that meet two at a time.
    """
    families = (placed.groupBy("family").agg(F.ceil(F.count("*") / FAMILY_BLOCK).alias("blocks"), F.min("component").alias("low"),
                                             F.max("component").alias("high")).where("low < high").select("family", "blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = (placed.join(families, "family").withColumn("block", block).withColumn("other", other)
           .join(sets.select("node", "signature"), "node").join(known, "node")
           .groupBy("family", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
           .agg(F.collect_list(F.struct("component", "block", "signature", "shingles")).alias("members")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                members = batch.column("members")[row].values
                component, block = (members.field(i).to_numpy().copy() for i in range(2))
                marks = np.frombuffer(b"".join(members.field(2).to_pylist()), np.uint16).reshape(-1, SYMBOLS)
                full = [x.values.to_numpy() for x in members.field(3)]
                size = np.array([len(x) for x in full])
                apart = batch.column("first")[row].as_py() != batch.column("second")[row].as_py()
                found = []
                for i in range(len(size) - 1):
                    near = 100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])
                    near &= (component != component[i]) & (np.arange(len(size)) > i)
                    if apart:
                        near &= block != block[i]
                    near = np.flatnonzero(near)
                    for j in near[(marks[near] != marks[i]).sum(axis=1) <= most]:
                        if component[i] != component[j]:
                            shared = len(np.intersect1d(full[i], full[j], assume_unique=True))
                            if 100 * shared >= percent * (size[i] + size[j] - shared):
                                found.append((component[i], component[j]))
                                component[component == component[j]] = component[i]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["a", "b"])

    return met.select("first", "second", "members").mapInArrow(run, "a long, b long")


def full_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """Full shingle sets of the given (node, doc_id) as (node, shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            shingles, starts = shingle_sets(words_of(batch.column("text")), size)
            rows = pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(shingles.view(np.int64)))
            found = pa.array(set_ids(shingles, starts) == batch.column("node").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("node"), rows], ["node", "shingles"]).filter(found)

    wanted = docs.select("doc_id", "text").join(nodes, "doc_id").select("node", "text")
    return wanted.mapInArrow(run, "node long, shingles array<long>").dropDuplicates(["node"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` hundredths of their union."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return both.where(100 * shared >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Component of every row of ``docs``: (doc_id, n_shingles, component_id), the smallest doc_id it reaches."""
    rows = stored(described(docs, size))
    sets = stored(rows.where("node is not null").groupBy("node")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))
    buckets = masked_chunks(sets)
    leaders = buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    shared = buckets.join(leaders.drop("last"), "bucket")
    mean = SYMBOLS * (1 - percent / 100)
    most = int(mean + 6 * (mean * percent / 100) ** 0.5)
    led = stored(shared.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct())
    families = stored(components(led).withColumnRenamed("component", "family"))
    known = stored(full_sets(docs, families.join(sets, "node").select("node", "doc_id"), size))
    nearest = near_signatures(led, sets, most).groupBy("a").agg(F.min("b").alias("b"))
    linked = components(confirmed(nearest, known, percent))
    placed = stored(families.join(linked, "node", "left")
                    .select("family", "node", F.coalesce("component", "node").alias("component")))
    merged = components(links_across(placed, sets, known, most, percent)).toDF("component", "whole")
    labels = placed.join(merged, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
    return _component_ids(rows, labels)


def _component_ids(rows: DataFrame, labels: DataFrame) -> DataFrame:
    placed = (rows.drop("signature").join(labels, "node", "left")
              .withColumn("component", F.coalesce("component", "node")).drop("node"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that have the smallest id of their component."""
    dropped = near_duplicates(docs, size, percent).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
