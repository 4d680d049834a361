"""Token ids in files that can be searched: one wavelet matrix per shard.

Documents are written in ascending doc_id order and cut into shards.  A shard keeps one plane of bits for each binary
digit of an id, most significant first; below each plane the ids are grouped by its bit.  With running counts of ones,
a token can be read, counted or located from these planes alone.  A shard is one row in one compressed Parquet file, so
Spark writes and reads it wherever the cluster stores its tables, and a lost executor costs the shards in its hands.

A null text counts as an empty one.  Every document ends with the given end id.  Rows with equal doc_ids keep together,
ordered by their ids' checksum.  An empty table gives files without rows.  Extra columns are never read.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from heatcast.llm.bpe import Remembered, byte_letters
from heatcast.llm.stored import stored
from heatcast.llm.words import pieces, text_bytes

SHARD_TOKENS = 4 << 20
CACHED_PIECES = 1 << 19
RANK_BITS = 512
# Byte-level vocabularies split texts after a word before white space, and between Latin letters or digits and ASCII
# signs other than the apostrophe.  Texts are cut at these places; the library splits the pieces further where it must.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN = r"0-9A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02af"
_SIGNS = r"!-&(-/:-@\[-`{-~"
_PIECE = re.compile(f"[{_SPACE}]*(?:[{_LATIN}]++(?=[{_SIGNS}{_SPACE}]|$)|[{_SIGNS}]++(?=[{_LATIN}{_SPACE}]|$)"
                    f"|[^{_SPACE}]+)|[{_SPACE}]+")


class WaveletMatrix:
    """Token ids as bit planes with rank and select."""

    def __init__(self, planes: list[bytes], zeros: list[int], size: int):
        self.planes, self.zeros, self.size = planes, zeros, size
        self._ranks: dict[int, np.ndarray] = {}

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """The matrix of some ids, with as many planes as the largest needs."""
        planes, zeros = [], []
        for place in reversed(range(int(ids.max(initial=1)).bit_length())):
            ones = (ids & ids.dtype.type(1 << place)) != 0
            planes.append(np.packbits(ones).tobytes())
            zeros.append(len(ids) - int(np.count_nonzero(ones)))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(planes, zeros, len(ids))

    def ids(self) -> np.ndarray:
        """All token ids in order."""
        found = np.zeros(self.size, np.uint32 if len(self.planes) > 16 else np.uint16)
        for place, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.size).view(bool)
            above = np.empty_like(found)
            above[~ones] = found[:zeros]
            above[ones] = found[zeros:] | found.dtype.type(1 << place)
            found = above
        return found

    def _bits(self, plane: int, start: int, end: int) -> np.ndarray:
        first = start // 8
        cut = np.frombuffer(self.planes[plane], np.uint8, -(-end // 8) - first, first)
        return np.unpackbits(cut)[start - 8 * first : end - 8 * first]

    def _ones(self, plane: int, end: int) -> int:
        """How many of the first ``end`` bits of a plane are set."""
        if plane not in self._ranks:
            data = np.frombuffer(self.planes[plane], np.uint8)
            blocks = np.add.reduceat(np.bitwise_count(data), np.arange(0, len(data), RANK_BITS // 8), dtype=np.int64)
            self._ranks[plane] = np.concatenate([[0], np.cumsum(blocks)])
        block = end // RANK_BITS
        return int(self._ranks[plane][block]) + int(self._bits(plane, block * RANK_BITS, end).sum())

    def token(self, place: int) -> int:
        """The id at a place."""
        found = 0
        for plane, zeros in enumerate(self.zeros):
            bit = int(self._bits(plane, place, place + 1)[0])
            before = self._ones(plane, place)
            place = zeros + before if bit else place - before
            found = 2 * found + bit
        return found

    def _range(self, token: int) -> tuple[int, int]:
        """Where a token's occurrences stand below the last plane."""
        start, end = 0, self.size
        for plane, zeros in enumerate(self.zeros):
            before, until = self._ones(plane, start), self._ones(plane, end)
            if token >> (len(self.zeros) - 1 - plane) & 1:
                start, end = zeros + before, zeros + until
            else:
                start, end = start - before, end - until
        return start, end

    def count(self, token: int) -> int:
        """How often a token occurs."""
        start, end = self._range(token)
        return end - start

    def places(self, token: int) -> np.ndarray:
        """Every place of a token, ascending: its range is followed up through the planes."""
        found = np.arange(*self._range(token))
        for plane in reversed(range(len(self.zeros))):
            if not len(found):
                break
            set_here = token >> (len(self.zeros) - 1 - plane) & 1
            found = self._select(plane, set_here, found - self.zeros[plane] * set_here)
        return found

    def _select(self, plane: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Places of the given consecutive set (or clear) bits of a plane."""
        self._ones(plane, 0)
        ones = self._ranks[plane]
        before = ones if bit else np.minimum(np.arange(len(ones)) * RANK_BITS, self.size) - ones
        first = int(np.searchsorted(before, numbers[0], side="right")) - 1
        last = int(np.searchsorted(before, numbers[-1], side="right"))
        start = first * RANK_BITS
        bits = self._bits(plane, start, min(last * RANK_BITS, self.size))
        return start + np.flatnonzero(bits == bit)[numbers - before[first]]


class Encoder:
    """Token ids of texts by the ``tokenizers`` library, which sees each common piece of text once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        from tokenizers import Tokenizer
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._kind = "I" if self._library.get_vocab_size() > 1 << 16 else "H"
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        spec = json.loads(definition)
        steps = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or steps.get("type") != "ByteLevel" or steps["add_prefix_space"] or not steps["use_regex"]:
            raise ValueError("only byte-level vocabularies without a normalizer are supported")
        self._letters = dict(enumerate(byte_letters()))
        self._pieces = Remembered(self._encode_piece, CACHED_PIECES)

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(self._kind)

    def _encode_piece(self, piece: str) -> bytes:
        word = piece[1:] if piece[0] == " " else piece
        if word.isalpha() and max(word) < "\u02b0":
            # The library would not split such a piece, so its model can take it as it is.
            tokens = self._library.model.tokenize(piece.encode().decode("latin-1").translate(self._letters))
            return array(self._kind, [token.id for token in tokens]).tobytes()
        return array(self._kind, self._library.encode(piece, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as machine integers of ``dtype``."""
        if any(mark in text for mark in self._special):
            return self._encode_piece(text)
        return b"".join(map(self._pieces.__getitem__, _PIECE.findall(text)))


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def encoded(docs: DataFrame, vocabulary_path: str, end_id: int) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, the ids with the end id, and their crc32."""
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        end = np.array([end_id], coder.dtype).tobytes()
        for batch in pieces(batches):
            coded = [coder.encode(text or "") + end for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(ids) // coder.dtype.itemsize for ids in coded], pa.int64()),
                 pa.array(map(crc32, coded), pa.int64()), pa.array(coded, pa.binary())], ["doc_id", "n_tokens", "crc32", "ids"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, crc32 long, ids binary")


def shards(coded: DataFrame) -> DataFrame:
    """Shards of (doc_id, n_tokens, crc32, ids): their wavelet matrices, with the ids and sizes of their documents.

    Each range of doc_ids is gone through in order; a shard is closed when it has ``SHARD_TOKENS``.  Shards are numbered
    in ascending order of their documents.
    """
    ranges = coded.agg(F.ceil(F.sum("n_tokens") / SHARD_TOKENS)).first()[0] or 1
    kind = coded.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, size = TaskContext.get().partitionId() << 32, [], 0

        def shard() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting)
            sizes, ids = rows["n_tokens"].to_numpy(), np.concatenate([text_bytes(x.column("ids"))[0] for x in waiting])
            matrix = WaveletMatrix.of(ids.view(f"u{len(ids) // int(sizes.sum())}"))
            row = {"shard": number, "size": matrix.size, "zeros": matrix.zeros, "planes": matrix.planes,
                   "doc_ids": rows["doc_id"].to_pylist(), "sizes": sizes}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            ends = np.cumsum(batch.column("n_tokens").to_numpy())
            at = 0
            while at < batch.num_rows:
                done = int(ends[at - 1]) if at else 0
                stop = min(int(np.searchsorted(ends, done + SHARD_TOKENS - size)) + 1, batch.num_rows)
                waiting.append(batch.slice(at, stop - at))
                size += int(ends[stop - 1]) - done
                at = stop
                if size >= SHARD_TOKENS:
                    yield shard()
                    number, waiting, size = number + 1, [], 0
        if waiting:
            yield shard()

    schema = to_arrow_schema(shard_type := T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("size", T.LongType()),
        T.StructField("zeros", T.ArrayType(T.LongType())), T.StructField("planes", T.ArrayType(T.BinaryType())),
        T.StructField("doc_ids", T.ArrayType(kind)), T.StructField("sizes", T.ArrayType(T.LongType()))]))
    ordered = coded.repartitionByRange(int(ranges), "doc_id", "crc32").sortWithinPartitions("doc_id", "crc32")
    return ordered.mapInArrow(run, shard_type)


def write_tokens(docs: DataFrame, vocabulary_path: str, path: str, end_id: int) -> None:
    """Encode every text, append the end id, and write the ids as one file per shard in the new folder ``path``."""
    coded = stored(encoded(docs, vocabulary_path, end_id))
    shards(coded).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written files: doc_id, start (ids of all documents before it) and ids, each as four bytes."""
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # Stored first, so that Spark knows its size: one short row a shard, joined without moving the ids where it is small.
    first = stored(files.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, _, sizes, documents = (batch.column(i)[row] for i in range(4))
                ids = matrix_of(batch, row).ids().astype("<u4")
                ends = np.cumsum(np.concatenate([[0], sizes.values.to_numpy()]))
                for at in range(0, len(ends) - 1, 1000):
                    own = ends[at : at + 1001]
                    offsets = pa.py_buffer((4 * (own - own[0])).astype(np.int64))
                    texts = [None, offsets, pa.py_buffer(ids[own[0] : own[-1]])]
                    yield pa.RecordBatch.from_arrays(
                        [documents.values.slice(at, len(own) - 1), pa.array(np.full(len(own) - 1, number.as_py())),
                         pa.array(own[:-1]), pa.Array.from_buffers(pa.large_binary(), len(own) - 1, texts).cast(pa.binary())],
                        ["doc_id", "shard", "place", "ids"])

    rows = files.select(*_SHARD_COLUMNS).mapInArrow(run, f"doc_id {kind}, shard long, place long, ids binary")
    return rows.join(first, "shard").select("doc_id", (F.col("first") + F.col("place")).alias("start"), "ids")


_SHARD_COLUMNS = ["shard", "size", "sizes", "doc_ids", "zeros", "planes"]


def matrix_of(batch: pa.RecordBatch, row: int) -> WaveletMatrix:
    return WaveletMatrix(batch.column("planes")[row].as_py(), batch.column("zeros")[row].as_py(),
                         batch.column("size")[row].as_py())


def occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token in written files: doc_id, and its place in the document; no other id is decoded."""
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                places = matrix_of(batch, row).places(token)
                starts = np.cumsum(np.concatenate([[0], batch.column("sizes")[row].values.to_numpy()]))
                owner = np.searchsorted(starts, places, side="right") - 1
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[row].values.take(pa.array(owner)),
                                                  pa.array(places - starts[owner])], ["doc_id", "place"])

    return files.select(*_SHARD_COLUMNS).mapInArrow(run, f"doc_id {kind}, place long")
