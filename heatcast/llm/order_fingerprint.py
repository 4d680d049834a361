"""Order MinHash fingerprints of whole texts, in DataFrame functions only.

A text's word pairs are numbered by occurrence, so the third "of the" differs from the first.  Each of ``SIGNATURES``
cells puts the numbered pairs of the whole text in a random order of its own, parts them at random into two halves and
selects the first pair of each half; when one half is empty, the last pair of the other stands in.  The two are hashed
in the order in which they stand in the text.  Two texts agree in a cell when they share the selected pairs and their
order, which becomes rarer with the edit distance between them; their likeness is the share of cells that agree.

A pair's rank in a cell is the round in which it comes there, then a hash.  A pair comes to one cell a round and to all
in ``SIGNATURES`` rounds.  Rounds that can't change a selection any more are left out: a text of up to 52 words has
them all, a longer one as many as give each half ``HALF_PAIRS`` pairs on average, so that fewer than one text in a
billion has a half that a later round would fill.

Null and empty texts have the empty fingerprint, are like each other (1) and unlike all others (0).  Repeated rows
get equal results.  Extra columns are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcast.llm.stored import stored

SIGNATURES = 64
WORD_GAP = "[\\x20\\x09-\\x0D]+"
PLACE_BITS = 24
ROUND_BITS = 6
HALF_PAIRS = 26


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprint of each key as (keys, fingerprint): 8 hexadecimal digits for each cell, dots for an empty one.

    ``texts`` has the keys and text.  Rows of one key must have equal texts.
    """
    words = F.split("text", WORD_GAP)
    rounds = F.least(F.lit(SIGNATURES), F.ceil(F.lit(2 * SIGNATURES * HALF_PAIRS) / F.size("_words"))).cast("int")
    pairs = (texts.select(*keys, F.monotonically_increasing_id().alias("_row"), words.alias("_words"))
             .select(*keys, "_row", rounds.alias("_rounds"),
                     F.posexplode(F.arrays_zip("_words", F.expr("slice(_words, 2, size(_words))").alias("_next"))))
             .select(*keys, "_row", "_rounds", "pos", F.xxhash64("col._words", "col._next").alias("_pair")))
    occurrence = F.row_number().over(Window.partitionBy(*keys, "_row", "_pair").orderBy("pos"))
    dealt = (pairs.withColumn("_value", F.xxhash64("_pair", occurrence))
             .select(*keys, "pos", "_value", F.explode(F.sequence(F.lit(0), F.col("_rounds") - 1)).alias("_round"))
             .withColumn("_hash", F.when(F.col("_round") == 0, F.col("_value")).otherwise(F.xxhash64("_value", "_round"))))
    # An odd step leads through all cells.
    step = F.shiftrightunsigned("_value", 32).bitwiseAND(SIGNATURES - 1).bitwiseOR(F.lit(1))
    cell = (F.col("_value").bitwiseAND(SIGNATURES - 1) + F.col("_round") * step).bitwiseAND(SIGNATURES - 1)
    # The round decides, then the hash; the lowest bits hold the place in the text.
    packed = (F.shiftleft(F.col("_round").cast("long"), 63 - ROUND_BITS)
              + F.shiftleft(F.shiftright("_hash", 1 + ROUND_BITS + PLACE_BITS), PLACE_BITS)
              + F.col("pos").cast("long").bitwiseAND((1 << PLACE_BITS) - 1))
    halves = (dealt.select(*keys, cell.cast("int").alias("_cell"), (F.col("_hash").bitwiseAND(SIGNATURES) != 0).alias("_second"),
                           packed.alias("_packed"))
              .groupBy(*keys, "_cell").agg(F.min(F.expr("if(_second, null, _packed)")).alias("_a"),
                                           F.min(F.expr("if(_second, _packed, null)")).alias("_b"),
                                           F.max("_packed").alias("_last"))
              .select(*keys, "_cell", F.coalesce("_a", "_last").alias("a"), F.coalesce("_b", "_last").alias("b")))
    place = lambda c: F.col(c).bitwiseAND((1 << PLACE_BITS) - 1)
    kept = lambda c: F.shiftrightunsigned(c, PLACE_BITS)
    ordered = F.when(place("a") <= place("b"), F.xxhash64(kept("a"), kept("b"))).otherwise(F.xxhash64(kept("b"), kept("a")))
    digits = F.lpad(F.lower(F.hex(F.shiftrightunsigned(ordered, 32))), 8, "0")
    cells = halves.select(*keys, F.struct("_cell", digits.alias("digits")).alias("_one")).groupBy(*keys)
    found = F.map_from_entries(F.collect_list("_one"))
    return cells.agg(found.alias("_found")).select(*keys, F.expr(
        f"array_join(transform(sequence(0, {SIGNATURES - 1}), i -> coalesce(_found[i], '........')), '')").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the cells in use by either fingerprint in which both agree."""
    cell = lambda x, i: F.substr(x, i * 8 + 1, F.lit(8))
    cells = F.sequence(F.lit(0), F.lit(SIGNATURES - 1))
    used = F.size(F.filter(cells, lambda i: (cell(a, i) != "........") | (cell(b, i) != "........")))
    same = F.size(F.filter(cells, lambda i: (cell(a, i) == cell(b, i)) & (cell(a, i) != "........")))
    return F.when((a == "") | (b == "") | (used == 0), (a == b).cast("double")).otherwise(same / used)


def next_documents(docs: DataFrame) -> DataFrame:
    """The next document of each by descending id, the first after the last: (id, hash, n, next_id, next_hash).

    Only ids, hashes and lengths are sorted.  Each sorted range is numbered by itself; a row a range links them.
    """
    mark = F.struct("id", "hash", "n")
    slim = docs.select("id", "hash", F.char_length("text").alias("n")).distinct()
    slim = stored(slim.repartitionByRange(F.desc("id"), F.desc("hash")).withColumn("part", F.spark_partition_id()))
    ends = slim.groupBy("part").agg(F.max(mark).alias("top"))
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select("part", F.coalesce(F.lead("top").over(Window.orderBy("part")), F.first("top").over(everything)).alias("after"))
    inside = Window.partitionBy("part").orderBy(F.desc("id"), F.desc("hash"))
    return (slim.withColumn("inner", F.lead(mark).over(inside)).join(ends, "part")
            .withColumn("next", F.coalesce("inner", "after"))
            .select("id", "hash", "n", F.col("next.id").alias("next_id"), F.col("next.hash").alias("next_hash")))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how like they are.

    The edited text ends in the beginning of the next document by descending id: as many characters as are replaced,
    a third of the text rounded down.  Rows of equal id and text are one document, and each gets its result.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    key = F.xxhash64("id", "hash")
    links = stored(next_documents(texts).withColumn("key", key).withColumn("next_key", F.xxhash64("next_id", "next_hash")))
    # Both uses of the texts read the same two columns, so one shuffle of them serves both.
    texts = texts.select(key.alias("key"), "text")
    cut = F.floor(F.col("n") / 3).cast("int")
    before = links.select(F.col("next_key").alias("key"), F.col("key").alias("taker"), cut.alias("cut"))
    parts = (texts.join(before, "key").groupBy("taker")
             .agg(F.first(F.left("text", F.col("cut"))).alias("tail")).withColumnRenamed("taker", "key"))
    length = F.char_length("text")
    edited = F.concat(F.left("text", length - F.floor(length / 3).cast("int")), F.col("tail"))
    both = texts.join(parts, "key").withColumn("edited", edited)
    rows = stored(both.select("key", length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")))
    forms = both.select("key", F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"),
                                                 F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("form"))
    prints = fingerprints(forms.select("key", "form.is_edited", "form.text").where("text != ''"), ["key", "is_edited"])
    prints = stored(prints.groupBy("key").agg(F.max(F.expr("if(is_edited, null, fingerprint)")).alias("fingerprint"),
                                              F.max(F.expr("if(is_edited, fingerprint, null)")).alias("edited_fingerprint")))
    following = prints.select(F.col("key").alias("next_key"), F.col("fingerprint").alias("next_fingerprint"))
    own, other, after = (F.coalesce(c, F.lit("")) for c in ("fingerprint", "edited_fingerprint", "next_fingerprint"))
    return (rows.join(links.select("key", "id", "next_key"), "key").join(prints, "key", "left").join(following, "next_key", "left")
            .select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256", own.alias("fingerprint"),
                    other.alias("edited_fingerprint"), likeness(own, other).alias("near_edited"),
                    likeness(own, after).alias("near_next")))
