"""Mixing sources to target weights by weighted fair queueing.

The documents of a source are shuffled and queue up, up to ``MOST_PASSES`` times over.  A document's virtual finish
time is the words that its source has served by then, divided by the source's target; serving all queues in order of
finish time gives every source its share at any moment.  The mix is cut where the total budget is reached, within
a document if need be.

Running totals are exact sums over fixed ranges of the shuffle order and of the finish time, so no source and no
range is ever summed in one task.  Words are runs of characters other than white space (space, tab to carriage return).
Null and blank texts have no words and are never taken; a null source is a source of its own, the last.
Repeated rows are separate documents.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcast.llm.stored import free_name, stored

WORD_EDGE = "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])"
MOST_PASSES = 3
RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_passes: int = MOST_PASSES) -> DataFrame:
    """Words to take from each source: (source, source_size, target), one row a source.

    Sources in code point order, null last, take the weights in turn and share the total number of words.  No
    target exceeds ``most_passes`` times its source; what is cut off there is shared again by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
               .withColumn("most", F.col("source_size") * float(most_passes)))
    # Filling up in order of most / weight: the final level is the highest that any number of full sources implies.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (sources.withColumn("level", rest / F.sum("weight").over(after))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def running_total(rows: DataFrame, keys: list[str], range_column: str, order: list[str], name: str) -> DataFrame:
    """Add the sum of ``size`` over all rows of the same keys up to and including this one."""
    within = Window.partitionBy(*keys, range_column).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    across = Window.partitionBy(*keys).orderBy(range_column).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy(*keys, range_column).agg(F.sum("size").alias("_range"))
              .select(*(F.col(k).alias(f"_{k}") for k in [*keys, range_column]),
                      F.coalesce(F.sum("_range").over(across), F.lit(0)).alias("_before")))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, range_column]]
    return (rows.withColumn("_within", F.sum("size").over(within)).join(ranges, same)
            .withColumn(name, F.col("_within") + F.col("_before"))
            .drop("_within", "_before", *(f"_{k}" for k in [*keys, range_column])))


def serving_range(due: Column, finish: Column, row: Column) -> Column:
    """Range of the finish time; rows with nothing due add to no total and are spread over as many ranges after it."""
    return F.when(due > 0, F.floor(finish * RANGES)).otherwise(RANGES + 1 + F.pmod(F.xxhash64(row), F.lit(RANGES)))


def mix(docs: DataFrame, weights: Sequence[float], most_passes: int = MOST_PASSES) -> DataFrame:
    """Plan of the mix: (row, doc_id, size, source_size, target, pass, finish, taken), one row a document and pass.

    ``docs`` has row, doc_id, source and size, and must not change between reads.  Every document has a row for
    pass 0; ``taken`` is the number of its words that the mix takes in that pass.
    """
    order = F.xxhash64("doc_id", "size")
    queued = docs.select("row", "doc_id", "source", "size", order.alias("shuffled"),
                         F.shiftrightunsigned(order, 52).alias("part"))
    targets = source_targets(docs, weights, most_passes).withColumnRenamed("source", "_source")
    queued = (running_total(queued, ["source"], "part", ["shuffled", "row"], "served")
              .join(targets, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1)))))
    end = F.col("served") + F.col("pass") * F.col("source_size")
    due = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - end + F.col("size")))
    served = (queued.withColumn("finish", F.least(F.lit(1.0), F.try_divide(end, F.col("target")))).withColumn("size_", F.col("size"))
              .withColumn("size", due).where("pass = 0 or size > 0").drop("source", "_source", "served", "shuffled", "part")
              .withColumn("moment", serving_range(F.col("size"), F.col("finish"), F.col("row"))))
    total = docs.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("budget"))
    timed = running_total(served, [], "moment", ["finish", "row", "pass"], "mixed").join(F.broadcast(total))
    over = F.greatest(F.lit(0), F.col("mixed") - F.col("budget"))
    return timed.select("row", "doc_id", F.col("size_").alias("size"), "source_size", "target", "pass", "finish",
                        F.greatest(F.lit(0), F.col("size") - over).alias("taken"))


def sized(docs: DataFrame) -> DataFrame:
    """Row number, id, source and word count of every document, kept on shared storage."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              F.monotonically_increasing_id().alias("row")))


def taken_words(docs: DataFrame, weights: Sequence[float], most_passes: int = MOST_PASSES) -> DataFrame:
    """Words that the mix takes of each document, repeats counted, with its source's size and target."""
    return (mix(sized(docs), weights, most_passes).groupBy("row", "doc_id", "size", "source_size", "target")
            .agg(F.sum("taken").alias("taken")).drop("row"))


def mixed_texts(docs: DataFrame, weights: Sequence[float], most_passes: int = MOST_PASSES) -> DataFrame:
    """The mix itself: rows of ``docs``, columns unchanged, in serving order.

    A document taken in several passes occurs as often; one that the budget cuts keeps its first words.
    """
    plan = mix(sized(docs), weights, most_passes).where("taken > 0")
    # Documents of one id and size (repeated rows) are told apart by their number among them on either side.
    size, key, copy, place, due, finish = (free_name(docs, x) for x in ("_size", "_key", "_copy", "_place", "_taken", "_finish"))
    plan = plan.select(F.xxhash64("doc_id", "size").alias(key), "row", F.col("taken").alias(due), F.col("finish").alias(finish))
    plan = plan.select(key, due, finish, F.dense_rank().over(Window.partitionBy(key).orderBy("row")).alias(place))
    texts = docs.withColumn(size, word_count(F.col("text"))).withColumn(key, F.xxhash64("doc_id", size))
    texts = texts.withColumn(copy, F.row_number().over(Window.partitionBy(key).orderBy("doc_id")))
    first_words = F.array_join(F.slice(F.split("text", WORD_EDGE), F.lit(1), F.col(due).cast("int")), "")
    text = F.when(F.col(due) < F.col(size), first_words).otherwise(F.col("text"))
    return (texts.join(plan, key).where(F.abs(F.col(copy) - F.col(place)) == 0)
            .withColumn("text", text).orderBy(finish).select(*docs.columns))
