"""Removal of repeated byte strings, judged on a suffix order of many texts at once.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier: in a document with a smaller id, or
earlier in the same one.  Strings are judged on the input and never cross documents.

Every such string holds one anchor, the smallest hash of its short substrings, so equal strings share their anchor.
Neighbouring strings of one anchor form a context of less than twice ``LENGTH`` bytes.  Contexts whose anchor occurs
once are unique.  Among equal contexts all but the first are repeats.  Different contexts of one anchor, found where
copies begin and end, are compared through their Burrows-Wheeler transform and longest common prefixes: these are built
column by column, each round inserting one symbol of every context.  Anchors with more than ``MOST_CONTEXTS`` contexts
have their strings grouped by hash instead, so that no group must fit in one task.

Null and short texts lose nothing.  Rows that share an id are taken as copies of one document, which do not repeat each
other.  Rows without an id lose nothing and count for nothing.  Extra columns are kept or never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatcast.llm.stored import free_name, stored
from heatcast.llm.words import RangeHash, pieces, text_bytes

LENGTH = 100
ANCHOR = 24
HALF = (LENGTH - ANCHOR) // 2
BLOCK_CONTEXTS = 1500
MOST_CONTEXTS = 5000


def contexts_of(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Contexts of some texts: anchor, context (hashes), text, start, and strings (how many begin in the context)."""
    width = LENGTH - ANCHOR + 1
    count = max(len(data) - LENGTH + 1, 0)
    ranges = RangeHash(data)
    place = np.arange(max(len(data) - ANCHOR + 1, 0))
    bits = np.uint64(max(int(len(data)).bit_length(), 1))
    hashes = ranges(place, place + ANCHOR)
    least = (hashes >> bits << bits) | place.astype(np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    anchor = (least[:count] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    inside = np.arange(count) + LENGTH <= offsets[text + 1]
    change = np.ones(count, bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(inside & change)
    strings = np.bincount(np.cumsum(change)[inside] - 1, minlength=1)
    strings = strings[strings > 0]
    return {"anchor": hashes[anchor[first]].view(np.int64), "context": ranges(first, first + strings + LENGTH - 1).view(np.int64),
            "text": text[first], "start": first - offsets[text[first]], "strings": strings}


def suffix_classes(symbols: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of ``size`` symbols in a collection of texts, as (text, start, class); equal ones share a class.

    The transform starts with the texts' ends.  Each round puts one more symbol in front of every text's suffix: the
    new suffix belongs after all that start with smaller symbols, in the order of what follows.  Its common prefix with a
    neighbour is one longer than the least one between the places that both come from.
    """
    lengths = np.diff(starts)
    texts = np.argsort(-lengths, kind="stable")
    lengths, ends = lengths[texts], starts[1:][texts]
    number = len(lengths)
    symbol = lambda count, done: np.where(lengths[:count] > done, symbols[np.maximum(ends[:count] - done - 1, 0)], 0)
    transform, common, place = symbol(number, 0).astype(np.uint16), np.zeros(number, np.int16), np.arange(number)
    for length in range(1, int(lengths[0]) + 1 if number else 0):
        active = int(np.searchsorted(-lengths, -length, side="right"))
        order = np.argsort(transform, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        closed = len(order) - np.count_nonzero(transform)
        new = rank[place[:active]]
        near = np.unique(np.concatenate([new, np.minimum(new + 1, len(order) - 1)]))
        near = near[near > closed]
        near = near[transform[order[near]] == transform[order[near - 1]]]
        near = near[np.argsort(-order[near - 1], kind="stable")]
        spans = np.stack([order[near - 1] + 1, order[near] + 1], axis=1).ravel()
        least = np.minimum.reduceat(np.append(common, 0), spans)[::2] if len(spans) else np.zeros(0, np.int16)
        shift = number - closed
        place = new + shift
        old = np.ones(len(order) + active, bool)
        old[place] = False
        grown, prefix = np.empty(len(old), np.uint16), np.zeros(len(old), np.int16)
        grown[old], prefix[old] = transform, common
        grown[place] = symbol(active, length)
        prefix[near + shift] = least + 1
        transform, common = grown, prefix
    order = np.argsort(transform, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    group, place, found = np.cumsum(common < size), np.arange(number), []
    for length in range(1, int(lengths[0]) + 1 if number else 0):
        active = int(np.searchsorted(-lengths, -length, side="right"))
        place = rank[place[:active]]
        if length >= size:
            found.append((texts[:active], lengths[:active] - length, group[place]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def anchors_in(data: np.ndarray, starts: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each context's anchor, and whether another context shares half of its surroundings.

    A string reaches at least ``HALF`` bytes beyond its anchor on one side, so other contexts repeat nothing.
    """
    ranges, sizes = RangeHash(data), np.diff(starts)
    text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - ANCHOR + 1, 0))
    place = starts[text] + np.arange(len(text)) - np.searchsorted(text, text)
    hits = np.flatnonzero(ranges(place, place + ANCHOR).view(np.int64) == anchor[text])
    _, first = np.unique(text[hits], return_index=True)
    place = place[hits[first]]
    shared = np.zeros(len(sizes), bool)
    for begin, end in ((place, place + ANCHOR + HALF), (place - HALF, place + ANCHOR)):
        fits = np.flatnonzero((begin >= starts[:-1]) & (end <= starts[1:]))
        _, same, times = np.unique(ranges(begin[fits], end[fits]), return_inverse=True, return_counts=True)
        shared[fits[times[same] > 1]] = True
    return place, shared


def repeats_among(contexts: pa.Table) -> pa.RecordBatch:
    """Runs of repeated bytes in contexts (anchor, doc, start, bytes) that hold all contexts of their anchors."""
    data, starts = text_bytes(contexts["bytes"].chunk(0))
    anchor, doc, start = (contexts[c].to_numpy() for c in ("anchor", "doc", "start"))
    place, shared = anchors_in(data, starts, anchor)
    # An anchor is equal in all its contexts, so one symbol stands for it.
    symbols = data.astype(np.uint16) + np.uint16(1)
    symbols[place] = 257 + np.unique(anchor, return_inverse=True)[1]
    kept = np.repeat(shared, np.diff(starts))
    kept[place[:, None] + np.arange(1, ANCHOR)] = False
    starts = np.concatenate([[0], np.cumsum(np.diff(starts)[shared] - ANCHOR + 1)])
    text, inner, group = suffix_classes(symbols[kept], starts, LENGTH - ANCHOR + 1)
    runs = later_runs(group, doc[shared][text], start[shared][text] + inner)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in runs], ["doc", "begin", "end"])


def later_runs(group: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (doc, begin, end) of bytes covered by strings that are not the first of their group."""
    order = np.lexsort((start, doc, group))
    again = order[1:][group[order[1:]] == group[order[:-1]]]
    doc, start = doc[again], start[again]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    cut = np.ones(len(doc) + 1, bool)
    cut[1:-1] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    first, last = np.flatnonzero(cut[:-1]), np.flatnonzero(cut[1:])
    return doc[first], start[first], start[last] + LENGTH


def repeated_runs(texts: DataFrame) -> DataFrame:
    """Runs of repeated bytes as (doc, begin, end), for documents of (doc_id, text)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = contexts_of(*text_bytes(batch.column("text")))
            doc = batch.column("doc_id").to_numpy()[found.pop("text")]
            yield pa.RecordBatch.from_arrays([pa.array(doc), *(pa.array(x) for x in found.values())], ["doc", *found])

    scanned = texts.mapInArrow(scan, "doc long, anchor long, context long, start long, strings long")
    often = scanned.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    shared = stored(scanned.join(often, "anchor"))
    firsts = stored(shared.groupBy("anchor", "context", "strings").agg(F.min(F.struct("doc", "start")).alias("first"),
                                                                       F.count("*").alias("times")))
    copies = (shared.join(firsts.where("times > 1").select("context", "first"), "context")
              .where("doc != first.doc or start != first.start")
              .select("doc", F.col("start").alias("begin"), (F.col("start") + F.col("strings") + LENGTH - 1).alias("end")))
    various = firsts.groupBy("anchor").agg(F.count("*").alias("contexts")).where("contexts > 1")
    edges = (firsts.join(various, "anchor").groupBy(F.col("first.doc").alias("doc_id"))
             .agg(F.collect_list(F.struct("anchor", (F.col("contexts") > MOST_CONTEXTS).alias("many"), "first.start", "strings"))
                  .alias("parts")))

    def cut(many: bool) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                data, offsets = text_bytes(batch.column("text"))
                parts = batch.column("parts")
                rows, parts = np.repeat(np.arange(len(parts)), parts.value_lengths().to_numpy()), parts.flatten()
                anchor, hot, start, strings = (parts.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                doc, begin = batch.column("doc_id").to_numpy()[rows], offsets[rows] + start
                fits = (hot == many) & (begin + strings + LENGTH - 1 <= offsets[rows + 1])
                anchor, start, strings, doc, begin = (x[fits] for x in (anchor, start, strings, doc, begin))
                if many:
                    again = np.repeat(np.arange(len(doc)), strings)
                    inner = np.arange(len(again)) - np.repeat(np.cumsum(strings) - strings, strings)
                    place = begin[again] + inner
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(RangeHash(data)(place, place + LENGTH).view(np.int64)), pa.array(doc[again]),
                         pa.array(start[again] + inner)], ["string", "doc", "start"])
                else:
                    own = [data[a : a + n + LENGTH - 1].tobytes() for a, n in zip(begin, strings, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(doc), pa.array(start), pa.array(own, pa.binary())],
                                                     ["anchor", "doc", "start", "bytes"])
        return run

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            at = 0
            for edge in [*(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1), len(anchor)]:
                if at == 0 and held and len(anchor) and held[-1].column("anchor")[-1].as_py() != anchor[0]:
                    if sum(x.num_rows for x in held) >= BLOCK_CONTEXTS:
                        yield repeats_among(pa.Table.from_batches(held).combine_chunks())
                        held = []
                if edge - at >= BLOCK_CONTEXTS and edge < len(anchor):
                    held.append(batch.slice(at, edge - at))
                    yield repeats_among(pa.Table.from_batches(held).combine_chunks())
                    held, at = [], edge
            if at < len(anchor):
                held.append(batch.slice(at))
        if held:
            yield repeats_among(pa.Table.from_batches(held).combine_chunks())

    placed = texts.join(edges, "doc_id")
    some = (placed.mapInArrow(cut(False), "anchor long, doc long, start long, bytes binary")
            .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "doc long, begin long, end long"))
    strings = placed.mapInArrow(cut(True), "string long, doc long, start long")
    first = strings.groupBy("string").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("times"))
    rest = (strings.join(first.where("times > 1"), "string").where("doc != first.doc or start != first.start")
            .select("doc", F.col("start").alias("begin"), (F.col("start") + LENGTH).alias("end")))
    return copies.union(some).union(rest)


def covered(runs: list[dict] | None, size: int) -> tuple[np.ndarray, int]:
    """Which bytes the runs cover, and in how many stretches."""
    edges = np.zeros(size + 1, np.int64)
    if runs:
        begin, end = (np.minimum(np.array([r[k] for r in runs]), size) for k in ("begin", "end"))
        np.add.at(edges, begin, 1)
        np.subtract.at(edges, end, 1)
    gone = np.cumsum(edges)[:-1] > 0
    return gone, int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())


def _with_runs(docs: DataFrame) -> DataFrame:
    runs = repeated_runs(docs.select("doc_id", "text").where("doc_id is not null"))
    runs = runs.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("begin", "end")).alias(name := free_name(docs, "_runs")))
    return docs.join(runs, "doc_id", "left").select(*docs.columns, name)


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, offsets = text_bytes(batch.column("text"))
            rows = []
            for i, runs in enumerate(batch.columns[-1].to_pylist()):
                own = data[offsets[i] : offsets[i + 1]]
                gone, spans = covered(runs, len(own))
                rows.append((len(own), int(gone.sum()), spans, hashlib.sha256(own[~gone].tobytes()).hexdigest()))
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))], ["doc_id", *names])

    rows = _with_runs(docs.select("doc_id", "text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated bytes cut out of text, other columns unchanged.

    A character that loses one of its bytes goes whole; a document that loses everything goes too.
    """
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, offsets = text_bytes(batch.column(at))
            texts = batch.column(at).to_pylist()
            keep = np.ones(len(texts), bool)
            for i, runs in enumerate(batch.columns[-1].to_pylist()):
                if runs:
                    own = data[offsets[i] : offsets[i + 1]]
                    gone, _ = covered(runs, len(own))
                    texts[i] = own[~gone].tobytes().decode("utf-8", "ignore")
                    keep[i] = bool(texts[i])
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1]).filter(pa.array(keep))

    return _with_runs(docs).mapInArrow(run, docs.schema)
