"""Ranked lexical search: the best documents for each item by exact integer scores, through pipelined term owners.

Terms are divided among owners by how many documents hold them, rare terms first.  The index is cut into blocks of
documents.  A bundle of items visits the owners in turn: at each stage it is cogrouped with the postings that this
owner has in a block, adds their contributions to its sparse accumulators and travels on.  After the last stage each
block gives its best documents, and the best of all blocks are selected.  An accumulator is left behind only when even
the largest contributions still to come could not lift it among its block's best, so results are exact.

Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z lower-cased.  An item or document
that is null or has no terms matches nothing; such a document counts nowhere.  Ties go to the smaller doc_id.  Of
several rows with one doc_id the one with most terms counts.  Equal items give one result; items that share an
item_id but not their text each give their own.  Extra columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcast.llm.stored import stored
from heatcast.llm.words import pieces, words_of

# A term that more than this share of the documents hold goes to the next owner.
OWNER_SHARES = (1 / 32, 1 / 8)
OWNERS = len(OWNER_SHARES) + 1
BLOCK_DOCUMENTS = 4096
BUNDLE_ITEMS = 256
SLOTS = 1 << 20

_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _slot(terms: np.ndarray) -> np.ndarray:
    return (terms.view(np.uint64) >> np.uint64(44)).astype(np.int64)


def _ends(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each text: its number of terms and where its distinct ones begin; and these, with how often each occurs."""
    words = words_of(texts, _BETWEEN)
    sizes, owner = np.diff(words.starts), words.owner
    order = np.lexsort((words.hashes, owner))
    owner, terms = owner[order], words.hashes[order]
    new = np.ones(len(terms), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1])
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(terms)))
    return sizes, np.searchsorted(owner[first], np.arange(len(sizes) + 1)), terms[first].view(np.int64), times


def _slot_values(rows: DataFrame, value: str, kind: type) -> np.ndarray:
    """A table of ``SLOTS`` entries from (slot, value) rows; its size is fixed, whatever the number of terms."""
    found = rows.select("slot", value).toArrow()
    table = np.zeros(SLOTS, kind)
    table[found["slot"].to_numpy()] = found[value].to_numpy()
    return table


def term_lists(rows: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """(key, n, terms, times) of every row with a term; with ``wanted``, only terms whose slot it marks are listed."""
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, starts, terms, times = term_counts(batch.column("text"))
            keep = np.ones(len(terms), bool) if shared.value is None else shared.value[_slot(terms)]
            ends = np.concatenate([[0], np.cumsum(keep)])[starts].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(sizes.astype(np.int64)), pa.ListArray.from_arrays(ends, pa.array(terms[keep])),
                 pa.ListArray.from_arrays(ends, pa.array(times[keep].astype(np.int64)))],
                [key, "n", "terms", "times"]).filter(pa.array(sizes > 0))

    texts = rows.select(key, "text")
    kind = texts.schema[key].dataType.simpleString()
    return texts.mapInArrow(run, f"{key} {kind}, n long, terms array<long>, times array<long>")


class Postings:
    """Every listed term of some documents, with the document's row and the impact of a term of weight 1 on it."""

    def __init__(self, norm: pa.Array, terms: pa.ListArray, times: pa.ListArray):
        self.row = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
        self.terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy()
        self.impacts = 1_000_000_000 * times // (1000 * times + 8 * norm.to_numpy()[self.row])


def term_statistics(index: DataFrame) -> DataFrame:
    """(term, holders, most): how many documents hold each listed term, and its largest impact on any of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = Postings(*batch.columns)
            terms, place = np.unique(listed.terms, return_inverse=True)
            most = np.zeros(len(terms), np.int64)
            np.maximum.at(most, place, listed.impacts)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(np.bincount(place, minlength=len(terms))),
                                              pa.array(most)], ["term", "holders", "most"])

    parts = index.select("norm", "terms", "times").mapInArrow(run, "term long, holders long, most long")
    return parts.groupBy("term").agg(F.sum("holders").alias("holders"), F.max("most").alias("most"))


def owned_by(index: DataFrame, owner: int, owners: np.ndarray) -> DataFrame:
    """The postings of one owner's terms; ``owners`` says whose a slot's terms are."""
    shared = index.sparkSession.sparkContext.broadcast(owners)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, times = batch.column("terms"), batch.column("times")
            keep = shared.value[_slot(terms.flatten().to_numpy())] == owner
            ends = _ends(keep)[_ends(terms.value_lengths().to_numpy())]
            lists = [pa.ListArray.from_arrays(ends, x.flatten().filter(pa.array(keep))) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("norm"), *lists],
                                             index_columns).filter(pa.array(np.diff(ends) > 0))

    index_columns = ["doc_id", "norm", "terms", "times"]
    return index.select(*index_columns).mapInArrow(run, "doc_id long, norm long, terms array<long>, times array<long>")


def add_contributions(bundle: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """One bundle's accumulators in one block after a term owner's postings were added.

    ``bundle`` has a row per item: the owner's terms and their weights, ``rest`` (the most that later owners can still
    add), and the documents and scores so far.  A document stays unless k others are ahead of all it could reach.
    """
    listed = Postings(*(postings[c].combine_chunks() for c in ("norm", "terms", "times")))
    order = np.argsort(listed.terms, kind="stable")
    terms, row, impacts = listed.terms[order], listed.row[order], listed.impacts[order]
    held = bundle["documents"].combine_chunks().flatten().to_numpy()
    documents, place = np.unique(np.concatenate([postings["doc_id"].to_numpy(), held]), return_inverse=True)
    row, place = place[row], place[postings.num_rows:]
    before = bundle["scores"].combine_chunks().flatten().to_numpy()
    own, weights = (bundle[c].combine_chunks() for c in ("terms", "weights"))
    own_ends, held_ends = (_ends(x.value_lengths().to_numpy()) for x in (own, bundle["documents"].combine_chunks()))
    first, last = (np.searchsorted(terms, own.flatten().to_numpy(), side) for side in ("left", "right"))
    weights = weights.flatten().to_numpy()
    kept, kept_scores = [], []
    for item, rest in enumerate(bundle["rest"].to_numpy()):
        scores = np.zeros(len(documents), np.int64)
        here = slice(held_ends[item], held_ends[item + 1])
        scores[place[here]] = before[here]
        for i in range(own_ends[item], own_ends[item + 1]):
            scores[row[first[i] : last[i]]] += weights[i] * impacts[first[i] : last[i]]
        found = np.flatnonzero(scores)
        if len(found) > k:
            ahead = np.partition(scores[found], -k)[-k]
            found = found[scores[found] + rest >= ahead]
        kept.append(documents[found])
        kept_scores.append(scores[found])
    ends = _ends([len(x) for x in kept])
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*x, np.zeros(0, np.int64)]))) for x in (kept, kept_scores)]
    return pa.table([bundle["bundle"], bundle["block"], bundle["item"], *lists], _STATE.names)


_STATE = pa.schema([("bundle", pa.int64()), ("block", pa.int64()), ("item", pa.int64()),
                    ("documents", pa.list_(pa.int64())), ("scores", pa.list_(pa.int64()))])
_STATE_TYPE = "bundle long, block long, item long, documents array<long>, scores array<long>"


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (doc_id, text) of each item (item_id, text): (item_id, rank, doc_id, score).

    Per occurrence in the item a term adds w * (10^9 tf div (1000 tf + 8 m)), where w grows with its rarity and m with
    the document's length; documents with score 0 are not listed.
    """
    items = stored(items.select("item_id", "text").distinct().withColumn("item", F.xxhash64("item_id", "text")))
    asked = stored(term_lists(items, "item").select("item", F.inline(F.arrays_zip("terms", "times"))).toDF("item", "term", "times"))
    slot = F.shiftrightunsigned("term", 44).cast("int").alias("slot")
    wanted = _slot_values(asked.select(slot).distinct().withColumn("wanted", F.lit(True)), "wanted", bool)

    lists = term_lists(docs.where("doc_id is not null"), "doc_id", wanted)
    index = stored(lists.groupBy("doc_id").agg(F.max(F.struct("n", "terms", "times")).alias("r")).select("doc_id", "r.*"))
    documents, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    # The product may exceed 64 bits, so it is taken in decimals.
    norm = F.expr(f"25 + (75 * cast(n as decimal(20, 0)) * {documents}) div {length}")
    index = index.withColumn("norm", norm)

    known = stored(term_statistics(index))
    share = F.max("holders") / F.lit(max(documents, 1))
    owner_of = known.groupBy(slot).agg(sum((share > s).cast("int") for s in OWNER_SHARES).alias("owner"))
    owners = _slot_values(owner_of, "owner", np.int8)
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("holders") + 1))) * F.col("times")
    plan = stored(asked.join(known, "term").withColumn("slot", slot).join(owner_of, "slot")
                  .select("item", "owner", "term", weight.alias("weight"), (weight * F.col("most")).alias("most")))

    blocks, bundles = max(1, -(-documents // BLOCK_DOCUMENTS)), max(1, -(-items.count() // BUNDLE_ITEMS))
    bundle = F.pmod(F.xxhash64("item"), F.lit(bundles)).alias("bundle")
    none = F.array().cast("array<long>")

    def numbers(count: int) -> Column:
        return F.explode(F.expr(f"sequence(0L, {count - 1}L)"))

    state = items.select(bundle, numbers(blocks).alias("block"), "item",
                         none.alias("documents"), none.alias("scores"))
    for owner in range(OWNERS):
        mine = F.when(F.col("owner") == owner, F.struct("term", "weight"))
        part = plan.groupBy("item").agg(F.collect_list(mine).alias("mine"),
                                        F.coalesce(F.sum(F.when(F.col("owner") > owner, F.col("most"))), F.lit(0)).alias("rest"))
        part = part.select("item", F.col("mine.term").alias("terms"), F.col("mine.weight").alias("weights"), "rest")
        postings = (owned_by(index, owner, owners).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
                    .withColumn("bundle", numbers(bundles)))
        state = (state.join(part, "item").groupBy("bundle", "block").cogroup(postings.groupBy("bundle", "block"))
                 .applyInArrow(lambda a, b: add_contributions(a, b, k), _STATE_TYPE))

    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = (state.select("item", F.inline(F.arrays_zip("documents", "scores"))).toDF("item", "doc_id", "score")
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    return found.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
