"""Byte-pair encoding and decoding of whole texts with a published word-end vocabulary.

A word is encoded without replaying its merges: an Aho-Corasick automaton gives the longest token at each
place, a token is accepted when the merges would leave it beside its predecessor, and otherwise a shorter
one is tried or the last token taken back.  Decoding copies token strings out of one buffer by offset.

Ids and decoded texts equal those of the ``tokenizers`` library for the same file, but for letters that
only a newer Unicode version than the library's defines.  A null text counts as an
empty one, which has no ids and decodes to an empty text.  Rows are encoded one by one, so repeated rows get
equal results, and extra columns are never read.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from heatcast.llm.words import pieces

CACHED_WORDS = 500_000
CACHED_PAIRS = 500_000
LONGEST_REMEMBERED = 100


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Remembered(dict):
    """Results of a function by argument, but for very long ones; when ``limit`` are held, it starts afresh."""

    def __init__(self, function: Callable, limit: int):
        super().__init__()
        self._function, self._limit = function, limit

    def __missing__(self, key):
        result = self._function(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= self._limit:
                self.clear()
            self[key] = result
        return result


class WordEncoder:
    """Encoder and decoder for the text of one vocabulary file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [x["type"] for x in spec["normalizer"]["normalizers"]]
        if (steps != ["NFC", "Replace", "Lowercase"] or not split["invert"] or spec["decoder"]
                or model["type"] != "BPE" or any(x["normalized"] for x in spec["added_tokens"])):
            raise ValueError("only lower-casing BPE vocabularies with word ends and no decoder are supported")
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        merges = [tuple(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
        self._pattern = regex.compile(split["pattern"]["Regex"])
        self._special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")

        # A unit is one byte, or the last byte of a word; tokens are strings of units in merge order.
        units = byte_letters()
        names = [*units, *(u + end for u in units)]
        place = {name: i for i, name in enumerate(names)}
        self._spelling = [chr(i) for i in range(512)]
        self._parts = [(i, i) for i in range(512)]
        self._joined: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = place[left], place[right]
            name = left + right
            if name in place:
                continue
            place[name] = self._joined[pair] = len(names)
            names.append(name)
            self._parts.append(pair)
            self._spelling.append(self._spelling[pair[0]] + self._spelling[pair[1]])
        self._ids = [vocabulary[name].to_bytes(4, "little") for name in names]
        self._sizes = [len(x) for x in self._spelling]
        self._automaton = ahocorasick.Automaton()
        for i, spelling in enumerate(self._spelling):
            self._automaton.add_word(spelling, i)
        self._automaton.make_automaton()
        known = {spelling: i for i, spelling in enumerate(self._spelling)}
        self._shorter = [next((known[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in known), -1)
                         for s in self._spelling]

        strings = {i: name for name, i in (vocabulary | self._special).items()}
        table = [(strings.get(i, "") + " ").encode() for i in range(max(strings) + 1)]
        self._letters = np.frombuffer(b"".join(table), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(x) for x in table])])
        self._pairs = Remembered(self._stay_apart, CACHED_PAIRS)
        self._words = Remembered(self.encode_word, CACHED_WORDS)
        self._chunks = Remembered(self._encode_chunk, CACHED_WORDS)

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves these neighbours as they are: no earlier merge spans their border."""
        left, right = pair
        before = len(self._ids)
        while self._joined.get((left, right), before) >= before:
            if left < 512 and right < 512:
                return True
            if left > right:
                before, left = left, self._parts[left][1]
            else:
                before, right = right + 1, self._parts[right][0]
        return False

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join([self._words[word] for word in self._pattern.findall(chunk)])

    def encode_word(self, word: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers."""
        data = word.encode()
        units = data[:-1].decode("latin-1") + chr(256 + data[-1])
        longest = [0] * len(units)
        sizes = self._sizes
        for last, token in self._automaton.iter(units):
            longest[last - sizes[token] + 1] = token
        shorter, apart = self._shorter, self._pairs
        tokens: list[int] = []
        dead: set[int] = set()
        at, token = 0, longest[0]
        while at < len(units):
            stop = at + sizes[token]
            if stop not in dead and (not tokens or apart[tokens[-1], token]):
                tokens.append(token)
                at = stop
                token = longest[at] if at < len(units) else 0
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                dead.add(at)
                token = tokens.pop()
                at -= sizes[token]
        return b"".join([self._ids[t] for t in tokens])

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if "<" in text and self._special:
            parts = self._special_pattern.split(text)
            if len(parts) > 1:
                return b"".join(self._special[p].to_bytes(4, "little") if p in self._special else self.encode(p)
                                for p in parts if p)
        # Letters are lowered one at a time: a sigma at a word's end stays the plain one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self._chunks.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of ids: the tokens' strings with a space between them."""
        start = self._offsets[ids]
        size = self._offsets[ids + 1] - start
        ends = np.cumsum(size)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)
        return self._letters[source].tobytes()[:-1]


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    for batch in pieces(batches):
        yield batch.column("doc_id"), [text or "" for text in batch.column("text").to_pylist()]


def encode_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, and SHA-256 of the ids and of the text decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(_definition(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for ids, texts in _texts(batches):
            coded = [coder.encode(text) for text in texts]
            decoded = (coder.decode(np.frombuffer(c, "<u4")) for c in coded)
            columns = [ids, pa.array([len(c) // 4 for c in coded], pa.int64()),
                       pa.array([hashlib.sha256(c).hexdigest() for c in coded]),
                       pa.array([hashlib.sha256(d).hexdigest() for d in decoded])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
                                "ids_sha256 string, decoded_sha256 string")


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per row of ``docs``: doc_id and its token ids, ready for training."""
    shared = docs.sparkSession.sparkContext.broadcast(_definition(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for ids, texts in _texts(batches):
            coded = [coder.encode(text) for text in texts]
            offsets = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
            tokens = pa.array(np.frombuffer(b"".join(coded), "<i4"))
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(offsets, tokens)], ["doc_id", "tokens"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens array<int>")
