"""Language-model scores of whole texts under a hidden Markov model of words.

Each of ``STATES`` hidden states emits word classes.  The ``OWN_CLASSES`` most frequent words, and the end of a
text, are classes of their own; the others share ``SHARED_CLASSES`` classes by their last letters, within which a word
has its add-one share, an unseen one the share of a count of 0.  So every word count of the corpus takes part, while
what executors hold in memory stays bounded: counts of rarer words are joined, not broadcast.

Training is Baum-Welch over all training texts.  The texts are split into ``SLICES`` disjoint slices, each twice the
size of the one before; every slice adds its expected counts under the model learned so far, summed over partitions.
Scoring is the scaled forward recursion over the whole text, which is its exact likelihood.

A null or blank text is the end token alone.  Repeated rows count and score one by one.  With no training texts
every word is unseen.  Extra columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcast.llm.stored import stored
from heatcast.llm.words import Words, pieces, total, words_of

STATES = 8
OWN_CLASSES = 1 << 15
SHARED_CLASSES = 1 << 10
SHARED_COUNTS = 1 << 18
SLICES = 6
PRIOR = 50.0
TOKENS_AT_ONCE = 1_500_000
END = 0


class Lexicon(NamedTuple):
    """Counts of the most frequent words (by hash, ascending) and totals of the training texts."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_totals: np.ndarray
    tokens: int
    distinct: int
    ends: int


class HiddenMarkovModel(NamedTuple):
    start: np.ndarray
    moves: np.ndarray
    emission: np.ndarray


def tail_classes(words: Words, which: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Shared class of each word, by its last two bytes."""
    first, end = words.first[which], words.end[which]
    return (words.ranges(np.maximum(first, end - 2), end) % np.uint64(SHARED_CLASSES)).astype(np.int32)


def word_counts(docs: DataFrame) -> DataFrame:
    """Count of each distinct word of the texts as (word, tail, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def merged() -> np.ndarray:
            word, tail, n = np.concatenate(held, axis=1)
            word, first, place = np.unique(word, return_index=True, return_inverse=True)
            return np.array([word, tail[first], np.bincount(place, n).astype(np.int64)])

        for batch in pieces(batches):
            words = words_of(batch.column("text"))
            distinct, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            held.append(np.array([distinct.view(np.int64), tail_classes(words, first), n]))
            if sum(x.shape[1] for x in held) > 3_000_000:
                held = [merged()]
                if held[0].shape[1] > 1_500_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], ["word", "tail", "n"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], ["word", "tail", "n"])

    counts = docs.select("text").mapInArrow(run, "word long, tail long, n long")
    return counts.groupBy("word").agg(F.min("tail").alias("tail"), F.sum("n").alias("n"))


def lexicon(counts: DataFrame, ends: int) -> Lexicon:
    """The bounded part of the counts that every executor holds."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(SHARED_COUNTS).collect()
    held, least = 0, 1 << 62
    for row in sizes:
        held += row.words
        if held > SHARED_COUNTS:
            break
        least = row.n
    common = counts.where(F.col("n") >= least).toArrow()
    word, tail, n = (common[c].to_numpy() for c in ("word", "tail", "n"))
    order = np.lexsort((word, -n))
    classes = tail + 1 + OWN_CLASSES
    classes[order[:OWN_CLASSES]] = np.arange(1, 1 + min(OWN_CLASSES, len(order)))
    own = classes <= OWN_CLASSES
    totals = np.ones(1 + OWN_CLASSES + SHARED_CLASSES)
    tokens = distinct = 0
    for row in counts.groupBy("tail").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        totals[1 + OWN_CLASSES + row.tail] += row.n + row.words
        tokens, distinct = tokens + row.n, distinct + row.words
    np.subtract.at(totals, 1 + OWN_CLASSES + tail[own], n[own] + 1)
    order = np.argsort(word.view(np.uint64))
    return Lexicon(word.view(np.uint64)[order], n[order], classes[order].astype(np.int32), totals,
                   tokens + ends, distinct + (ends > 0), ends)


class Coded(NamedTuple):
    """Word classes of some texts, each closed by ``END``, and each word's place in the lexicon (-1: not there)."""

    classes: np.ndarray
    starts: np.ndarray
    words: Words
    place: np.ndarray


def code(texts: pa.Array, known: Lexicon) -> Coded:
    words = words_of(texts)
    place = np.minimum(np.searchsorted(known.words, words.hashes), max(len(known.words) - 1, 0))
    found = known.words[place] == words.hashes if len(known.words) else np.zeros(len(place), bool)
    classes = tail_classes(words) + np.int32(1 + OWN_CLASSES)
    classes[found] = known.classes[place[found]]
    starts = words.starts + np.arange(len(words.starts))
    closed = np.full(starts[-1], END, np.int32)
    closed[np.arange(len(classes)) + words.owner] = classes
    return Coded(closed, starts, words, np.where(found, place, -1))


def forward(classes: np.ndarray, starts: np.ndarray, model: HiddenMarkovModel, counts: np.ndarray | None = None) -> np.ndarray:
    """Natural logarithm of each sequence's likelihood; all sequences advance together by one word a step.

    With ``counts`` (start, moves and emission, flat) the backward recursion follows and adds expected counts to it.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = starts[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left").tolist()
    edges = np.concatenate([[0], np.cumsum(active)]).astype(np.int64)
    lane = np.arange(edges[-1]) - np.repeat(edges[:-1], active)
    by_step = classes[first[lane] + np.repeat(np.arange(len(active)), active)]
    emitted = model.emission[by_step]
    scale = np.empty(len(by_step))
    states = np.empty_like(emitted) if counts is not None else None
    alpha = np.repeat(model.start[None, :], len(first), axis=0)
    for step, size in enumerate(active):
        low, high = edges[step], edges[step + 1]
        alpha = (alpha[:size] @ model.moves if step else alpha) * emitted[low:high]
        scale[low:high] = size_of = alpha.sum(axis=1)
        alpha /= size_of[:, None]
        if states is not None:
            states[low:high] = alpha
    result = np.empty(len(first))
    result[order] = np.bincount(lane, np.log(scale), len(first))
    if counts is not None:
        k = len(model.start)
        moves = np.zeros((k, k))
        beta = np.ones((len(first), k))
        for step in range(len(active) - 1, 0, -1):
            low, high, size = edges[step], edges[step + 1], active[step]
            ahead = emitted[low:high] * beta[:size] / scale[low:high, None]
            states[low:high] *= beta[:size]
            moves += states[edges[step - 1] : edges[step - 1] + size].T @ ahead
            beta[:size] = ahead @ model.moves.T
        if len(active):
            states[: active[0]] *= beta
            counts[:k] += states[: active[0]].sum(axis=0)
        counts[k : k + k * k] += (moves * model.moves).ravel()
        emission = counts[k + k * k :].reshape(-1, k)
        for state in range(k):
            emission[:, state] += np.bincount(by_step, states[:, state], len(emission))
    return result


def _gather(batches: Iterator[pa.RecordBatch], known: Lexicon) -> Iterator[list[tuple[pa.RecordBatch, Coded]]]:
    """Coded batches in lots large enough for the recursion to advance many texts at once."""
    lot, size = [], 0
    for batch in pieces(batches):
        coded = code(batch.column("text"), known)
        lot.append((batch, coded))
        size += len(coded.classes)
        if size >= TOKENS_AT_ONCE:
            yield lot
            lot, size = [], 0
    if lot:
        yield lot


def _joined(lot: list[tuple[pa.RecordBatch, Coded]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.concatenate([np.diff(coded.starts) for _, coded in lot])
    return np.concatenate([coded.classes for _, coded in lot]), np.concatenate([[0], np.cumsum(lengths)])


def _estimate(counts: np.ndarray, share: np.ndarray) -> HiddenMarkovModel:
    """Model of expected counts; ``share`` is the corpus-wide probability of each class."""
    start, moves, emission = counts[:STATES], counts[STATES : STATES * (STATES + 1)], counts[STATES * (STATES + 1) :]
    moves, emission = moves.reshape(STATES, STATES) + 1, emission.reshape(-1, STATES) + PRIOR * share[:, None]
    return HiddenMarkovModel((start + 1) / (start + 1).sum(), moves / moves.sum(axis=1, keepdims=True),
                             emission / emission.sum(axis=0))


def train(docs: DataFrame, known: Lexicon) -> HiddenMarkovModel:
    """Baum-Welch over all rows of ``docs``; only the sums of expected counts come to the driver."""
    context = docs.sparkSession.sparkContext
    share = known.class_totals.copy()
    share[END] = known.ends + 1
    share[known.classes[known.classes <= OWN_CLASSES]] = known.counts[known.classes <= OWN_CLASSES]
    share /= share.sum()
    counts = np.zeros(STATES * (1 + STATES + len(share)))
    random = np.random.default_rng(0)
    begin = share[:, None] * random.uniform(0.5, 1.5, (len(share), STATES))
    moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    model = HiddenMarkovModel(np.full(STATES, 1 / STATES), moves, begin / begin.sum(axis=0))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << SLICES))
    for step in range(SLICES):
        low, high = (0 if step == 0 else 1 << step), 2 << step
        shared = context.broadcast((known, model))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon_, model_ = shared.value
            own = np.zeros(STATES * (1 + STATES + len(model_.emission)))
            for lot in _gather(batches, lexicon_):
                forward(*_joined(lot), model_, own)
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(own[used])], ["cell", "n"])

        expected = (docs.where((place >= low) & (place < high)).select("text").mapInArrow(run, "cell long, n double")
                    .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
        counts[expected["cell"].to_numpy()] += expected["n"].to_numpy()
        model = _estimate(counts, share)
        shared.unpersist()
    return model


def score_documents(docs: DataFrame, counts: DataFrame, known: Lexicon, model: HiddenMarkovModel) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score (word counts alone) and score.

    Words outside the lexicon leave the scan as (row, word, n) and meet their counts in a join.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, model))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon_, model_ = shared.value
        weights = np.log10(lexicon_.counts + 1.0)
        for lot in _gather(batches, lexicon_):
            likelihood = forward(*_joined(lot), model_) / np.log(10)
            done = 0
            for batch, coded in lot:
                words, place, rows = coded.words, coded.place, batch.num_rows
                sums = np.append(weights, 0.0)[place]
                own = np.append(lexicon_.classes <= OWN_CLASSES, False)[place]
                tails = np.log10(lexicon_.class_totals[1 + OWN_CLASSES + tail_classes(words)])
                base = total(sums, words.starts) + np.log10(lexicon_.ends + 1)
                inner = total(np.where(own, 0.0, sums - tails), words.starts)
                rare = place < 0
                keys, n = np.unique(np.array([words.owner[rare], words.hashes[rare].view(np.int64)]), axis=1,
                                    return_counts=True) if rare.any() else (np.zeros((2, 0), np.int64), np.zeros(0, np.int64))
                offsets = np.searchsorted(keys[0], np.arange(rows + 1)).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(keys[1]), pa.array(n)], ["word", "n"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.diff(coded.starts)),
                     pa.array(total(place >= 0, words.starts) + (lexicon_.ends > 0)), pa.array(base),
                     pa.array(likelihood[done : done + rows] + inner), pa.ListArray.from_arrays(offsets, pairs)],
                    ["doc_id", "n_tokens", "n_known", "base", "inner", "rare"])
                done += rows

    scanned = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, n_known long, base double, inner double, rare array<struct<word:long,n:long>>")
    fixed = ["row", "doc_id", "n_tokens", "n_known", "base", "inner"]
    words = scanned.withColumn("row", F.monotonically_increasing_id()).select(*fixed, F.inline_outer("rare"))
    rest = (words.join(counts.select("word", F.col("n").alias("seen")), "word", "left").groupBy(*fixed)
            .agg(F.sum(F.expr("n * log10(coalesce(seen, 0) + 1)")).alias("more"),
                 F.sum(F.expr("if(seen is null, 0, n)")).alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    floor = float(np.log10(known.tokens + known.distinct + 1))
    return rest.select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
                       F.lit(known.tokens).cast("long").alias("train_tokens"),
                       (F.col("base") + more - F.col("n_tokens") * floor).alias("base_score"),
                       (F.col("inner") + more).alias("score"))


def learn_and_score(spark: SparkSession, docs: DataFrame, training: DataFrame) -> DataFrame:
    """Train on ``training`` and score every row of ``docs``; see ``score_documents`` for the result."""
    counts = stored(word_counts(training))
    known = lexicon(counts, training.count())
    return score_documents(docs, counts, known, train(training, known))
