"""Toxicity scores from subword-bag embeddings.

A word's vector is the mean of the vectors of its character sequences (and of the word itself), so an unseen
misspelling or ending shares most of them.  The vectors of ``WINDOW`` neighbouring words are averaged and go into
a linear softmax; a text scores as its most toxic window, however long it is.  Vectors and softmax are
trained jointly on a bounded sample of labelled rows (``SAMPLE_ROWS`` toxic ones and twice as many clean
ones, ``SAMPLE_BYTES`` in all, a third of them toxic).  Texts of over ``LONGEST_BYTES`` are scored but not learned from,
as one of them could take the place of all others.

An empty, blank or null text scores as one without any evidence.  Rows are scored one by one, so repeated rows
get equal scores, and extra columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatcast.llm.words import Words, pieces, words_of

SAMPLE_ROWS = 1000
SAMPLE_BYTES = 12 << 20
LONGEST_BYTES = 1 << 17
BUCKETS = 1 << 18
SIZES = (3, 4, 5, 6)
WINDOW = 2
MIN_TEXTS = 4
DECAY = 1.0
TOXIC = 0.7


class ToxicityModel(NamedTuple):
    """Softmax margin that each subword adds, and the margin of a text without words."""

    margins: np.ndarray
    bias: float


class WordBags(NamedTuple):
    """Distinct words of some texts, and the subwords of each as (bucket, word) pairs."""

    token_word: np.ndarray
    bucket: np.ndarray
    word: np.ndarray
    sizes: np.ndarray

    def means(self, margins: np.ndarray) -> np.ndarray:
        """Mean margin of each word in the texts."""
        return (np.bincount(self.word, margins[self.bucket], len(self.sizes)) / self.sizes)[self.token_word]


def word_bags(words: Words) -> WordBags:
    _, sample, token_word = np.unique(words.hashes, return_index=True, return_inverse=True)
    first, end = words.first[sample], words.end[sample]
    buckets, owners = [words.hashes[sample]], [np.arange(len(sample))]
    for size in SIZES:
        count = np.maximum(end - first - size + 1, 0)
        owner = np.repeat(np.arange(len(sample)), count)
        start = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        buckets.append(words.ranges(start, start + size))
        owners.append(owner)
    bucket, word = np.concatenate(buckets) % np.uint64(BUCKETS), np.concatenate(owners)
    return WordBags(token_word, bucket.astype(np.int64), word, np.bincount(word, minlength=len(sample)))


def window_means(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean of every window of words, one a word; also each window's first word and its end."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    first = np.arange(len(values))
    end = np.minimum(first + WINDOW, starts[owner + 1])
    first = np.maximum(np.minimum(first, end - WINDOW), starts[owner])
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return (sums[end] - sums[first]) / np.maximum(end - first, 1), first, end


def highest(values: np.ndarray, starts: np.ndarray, missing: float) -> np.ndarray:
    """Largest value of each text, ``missing`` for a text without any."""
    result = np.full(len(starts) - 1, missing, float)
    full = np.diff(starts) > 0
    if full.any():
        result[full] = np.maximum.reduceat(values, starts[:-1][full])
    return result


def common_buckets(bags: WordBags, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets in use by at least ``MIN_TEXTS`` texts, and each subword's place among them (the last: none of them)."""
    pairs = np.unique(owner * len(bags.sizes) + bags.token_word)
    order = np.argsort(bags.word, kind="stable")
    begins, texts = np.cumsum(bags.sizes) - bags.sizes, np.zeros(BUCKETS, np.int64)
    for part in range(16):  # a share of the texts at a time, to bound memory
        own = pairs[pairs // len(bags.sizes) % 16 == part]
        text, word = own // len(bags.sizes), own % len(bags.sizes)
        size = bags.sizes[word]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        found = np.unique(np.repeat(text, size) * BUCKETS + bags.bucket[order[np.repeat(begins[word], size) + inside]])
        texts += np.bincount(found % BUCKETS, minlength=BUCKETS)
    seen = np.flatnonzero(texts >= MIN_TEXTS)
    place = np.full(BUCKETS, len(seen))
    place[seen] = np.arange(len(seen))
    return seen, place[bags.bucket]


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 100, size: int = 8, rate: float = 0.05) -> ToxicityModel:
    """Train vectors and softmax together by gradient descent with momentum over all given texts.

    The first third of the rounds learns from every window of a text, the rest from its most toxic one.
    """
    words = words_of(texts)
    bags, starts = word_bags(words), words.starts
    del words  # its hash sums are as large as all texts eight times over
    owner = np.repeat(np.arange(len(toxic)), np.diff(starts))
    seen, local = common_buckets(bags, owner)
    bags = bags._replace(bucket=local)
    spread = 1 / np.maximum(np.diff(starts), 1)[owner]
    random = np.random.default_rng(0)
    vectors = np.vstack([random.normal(0, 0.1, (len(seen), size)), np.zeros(size)])
    softmax, bias = random.normal(0, 1, size), -1.0
    steps = [np.zeros_like(vectors), np.zeros_like(softmax), 0.0]
    scales = [np.zeros(len(vectors)), 0.0, 0.0]
    share = 1 / max(len(toxic), 1)
    for step in range(rounds if len(owner) else 0):
        means, first, end = window_means(bags.means(vectors @ softmax), starts)
        weight = spread
        if step > rounds // 3:
            best = highest(means, starts, 0.0)[owner]
            ties = means == best
            weight = ties / np.bincount(owner, ties, len(toxic))[owner]
        error = (1 / (1 + np.exp(-means - bias)) - toxic[owner]) * weight * share
        each = error / np.maximum(end - first, 1)
        edges = np.bincount(first, each, len(each) + 1) - np.bincount(end, each, len(each) + 1)
        by_word = np.bincount(bags.token_word, np.cumsum(edges)[:-1], len(bags.sizes)) / bags.sizes
        by_bucket = np.bincount(bags.bucket, by_word[bags.word], len(vectors))
        by_bucket[-1] = 0
        slopes = [by_bucket[:, None] * softmax, by_bucket @ vectors, error.sum()]
        sizes = [by_bucket**2, (slopes[1] ** 2).mean(), slopes[2] ** 2]
        for i in range(3):
            steps[i] = 0.9 * steps[i] + 0.1 * slopes[i]
            scales[i] = 0.99 * scales[i] + 0.01 * sizes[i]
        vectors *= 1 - rate * DECAY
        vectors -= rate * steps[0] / (np.sqrt(scales[0]) + 1e-8)[:, None]
        softmax = softmax - rate * steps[1] / (np.sqrt(scales[1]) + 1e-8)
        bias -= rate * steps[2] / (np.sqrt(scales[2]) + 1e-8)
    margins = np.zeros(BUCKETS, np.float32)
    margins[seen] = (vectors @ softmax)[:-1]
    return ToxicityModel(margins, float(bias))


def training_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Labelled texts to learn from: (doc_id, toxic, text), repeated rows once.

    Each class gives its first texts by hash, within its share of rows and of bytes.
    """
    marks = labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("hash")).where(F.octet_length("text") <= LONGEST_BYTES)
    marked = texts.select("doc_id", "hash", F.octet_length("text").alias("size")).join(marks, "doc_id").distinct()
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "hash")
    share = (2 - F.col("toxic")) / 3
    # The fixed limit comes first: Spark then drops most rows before it gathers a class.
    chosen = (marked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= 2 * sample_rows)
              .withColumn("bytes", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .where((F.col("place") <= 3 * sample_rows * share) & (F.col("bytes") <= SAMPLE_BYTES * share)))
    return (texts.join(F.broadcast(chosen.select("doc_id", "hash", "toxic")), ["doc_id", "hash"])
            .dropDuplicates(["doc_id", "hash", "toxic"]).select("doc_id", "toxic", "text"))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from documents (doc_id, text) whose ``labels`` row has ``toxic`` 0 or 1."""
    rows = training_sample(docs, labels, sample_rows).toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = rows["text"].chunk(0) if rows.num_rows else pa.array([], pa.string())
    return fit(texts, rows["toxic"].to_numpy() == 1)


def score(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic."""
    words = words_of(texts)
    means, _, _ = window_means(word_bags(words).means(model.margins), words.starts)
    return 1 / (1 + np.exp(-highest(means, words.starts, 0.0) - model.bias))


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC) -> DataFrame:
    """Rows of (doc_id, score, predicted), one for each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = score(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found),
                                              pa.array((found >= threshold).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
