"""Fill-in-the-middle transformation: the middle of a text moves to its end, behind markers.

A text is cut at two of its units (characters, words or lines).  Its UTF-8 bytes are divided into blocks of fixed size,
and a Fenwick tree holds how many units and how many code points begin in them.  A cut is found by descending the tree
by binary lifting to the cut's block, and then inside this block alone.

Where a text is cut, and in which form it is written, follows from a hash of its doc_id and a seed, so reruns agree and
no order of rows matters.  A null text counts as an empty one.  Empty texts and texts that hold a marker stay plain.
Equal ids cut equally long texts alike; rows are otherwise treated one by one, and extra columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcast.llm.words import SPACES, pieces, text_bytes

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
BLOCK_BYTES = 1024
_IS_SPACE = np.isin(np.arange(256), list(SPACES))


def unit_starts(data: np.ndarray, unit: str) -> np.ndarray:
    """Marks the bytes at which a unit begins; what stands before the first word belongs to it."""
    if unit == "character":
        return (data & 0xC0) != 0x80
    if unit == "word":
        space = _IS_SPACE[data]
        starts = ~space & np.concatenate([[True], space[:-1]])
        starts[np.flatnonzero(starts)[:1]] = False
    elif unit == "line":
        starts = np.concatenate([[False], data[:-1] == ord("\n")])
    else:
        raise ValueError("a unit is a character, word or line")
    starts[:1] = True
    return starts


class BlockCounts:
    """Fenwick tree over the fixed blocks of one text, with the units and code points that begin in each."""

    def __init__(self, units: np.ndarray, points: np.ndarray):
        self._units, self._points = units, points
        edges = np.arange(0, len(units), BLOCK_BYTES)
        counts = np.stack([np.add.reduceat(x, edges, dtype=np.int64) for x in (units, points)], axis=1)
        self._tree = np.vstack([np.zeros((1, 2), np.int64), counts])
        step = 1
        while step < len(self._tree):
            lower = np.arange(step, len(self._tree) - step, 2 * step)
            self._tree[lower + step] += self._tree[lower]
            step *= 2

    def locate(self, unit: int) -> tuple[int, int]:
        """Byte at which unit number ``unit`` begins (the end after the last), and the code points before it."""
        block, left, points = 0, unit, 0
        step = 1 << (len(self._tree) - 1).bit_length()
        while step:
            if block + step < len(self._tree) and self._tree[block + step, 0] <= left:
                block += step
                left -= int(self._tree[block, 0])
                points += int(self._tree[block, 1])
            step >>= 1
        first = block * BLOCK_BYTES
        if first >= len(self._units):
            return len(self._units), points
        inside = np.flatnonzero(self._units[first : first + BLOCK_BYTES])
        at = int(inside[left]) if left < len(inside) else len(self._units) - first
        return first + at, points + int(np.count_nonzero(self._points[first : first + at]))


def transformed(text: bytes, units: np.ndarray, points: np.ndarray, cuts: tuple[int, int],
                suffix_first: bool) -> tuple[bytes, int, int]:
    """A text with its middle at the end, and the code points of prefix and middle."""
    counts = BlockCounts(units, points)
    (a, before), (b, until) = (counts.locate(cut) for cut in sorted(cuts))
    prefix, middle, suffix = PREFIX.encode() + text[:a], MIDDLE.encode() + text[a:b], SUFFIX.encode() + text[b:]
    return b"".join([suffix, prefix, middle] if suffix_first else [prefix, suffix, middle]), before, until - before


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   unit: str = "character") -> DataFrame:
    """Every row of ``docs`` (doc_id, text) as (doc_id, n, form, prefix_chars, middle_chars, output).

    ``n`` counts the text's units.  ``form`` is psm (prefix, suffix, middle), spm (suffix first) or plain, for which the
    text is the output and the lengths are null.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, offsets = text_bytes(batch.column("text"))
            whole, points = data.tobytes(), unit_starts(data, "character")
            rows = []
            draws = zip(*(batch.column(f"h{i}").to_pylist() for i in range(1, 5)), strict=True)
            for start, end, (h1, h2, h3, h4) in zip(offsets[:-1], offsets[1:], draws, strict=True):
                text, own = whole[start:end], points[start:end]
                units = own if unit == "character" else unit_starts(data[start:end], unit)
                n = int(np.count_nonzero(units))
                if not text or h3 % 100 >= 100 - plain_percent or any(m.encode() in text for m in MARKERS):
                    rows.append((n, "plain", None, None, text))
                else:
                    form = "spm" if h4 % 100 < suffix_first_percent else "psm"
                    output, prefix, middle = transformed(text, units, own, (h1 % (n + 1), h2 % (n + 1)), form == "spm")
                    rows.append((n, form, prefix, middle, output))
            n, form, prefix, middle, output = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select("doc_id", "text", *numbers)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n long, form string, "
                                "prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made an output of this form."""
    parts = F.split(output, "|".join(MARKERS))
    turned = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(turned)
