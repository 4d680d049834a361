"""Language identification by cross-parsing.

Labelled text of each language is indexed in a suffix automaton.  A text is then parsed greedily into
the longest phrases that occur in that language's sample; the language that needs the fewest phrases per
symbol wins, the first in code point order on a tie.  Training sees a bounded sample of labelled rows
(``SAMPLE_ROWS`` texts a language, ``SAMPLE_SYMBOLS`` symbols over all languages), taken from ``STRETCHES`` places
spread over the whole of each text; every text is parsed whole.

The most frequent letters have symbols of their own.  Every other letter shares one of these by its code point, so that
scripts with thousands of letters keep most of their differences.

Texts that are null or hold no letter get ``und`` and score 0, as do all texts when nothing is labelled.
Rows are judged one by one, so repeated rows get equal results, and extra columns are never read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatcast.llm.words import pieces, text_bytes

UNDETERMINED = "und"
SAMPLE_ROWS = 100
SAMPLE_SYMBOLS = 100_000
STRETCHES = 4
ALPHABET = 64
LANE = 1024
GAP, RARE = 0, 1


class LanguageModel(NamedTuple):
    """One table of moves for all automata; a negative move ends a phrase and starts the next."""

    languages: list[str]
    letters: str
    roots: np.ndarray
    moves: np.ndarray


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all else."""
    return np.fromiter((ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint32, 0x110000)


@lru_cache(maxsize=4)
def _symbol_codes(letters: str) -> np.ndarray:
    """Symbol of every code point: a known letter in either case, a symbol shared with others, or a gap."""
    lower = _letter_codes()
    codes = np.where(lower > 0, RARE + lower % (ALPHABET - RARE), GAP).astype(np.uint8)
    for i, letter in enumerate(letters):
        for form in {letter, letter.upper(), letter.title()}:
            if len(form) == 1:
                codes[ord(form)] = i + 2
    return codes


def _symbols(text: str, letters: str) -> np.ndarray:
    codes = _symbol_codes(letters)[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    return codes[(codes != GAP) | (np.concatenate([[RARE], codes[:-1]]) != GAP)]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Moves of the smallest automaton that accepts every substring of the symbols; state 0 is its root."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = links[state]
        if state >= 0:
            target = moves[state][symbol]
            if lengths[target] == lengths[state] + 1:
                links[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                lengths.append(lengths[state] + 1)
                links.append(links[target])
                links[target] = links[new] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = links[state]
        last = new
    return moves


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS,
          sample_symbols: int = SAMPLE_SYMBOLS) -> LanguageModel:
    """Learn from rows of (doc_id, text, lang); rows without text or language are passed over."""
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample_rows).select("doc_id", "lang").distinct())
    length = sample_symbols // sample_rows
    room = F.greatest(F.lit(0), F.char_length("text") - length)
    places = F.sequence(F.lit(0), F.lit(STRETCHES - 1))
    stretches = F.transform(places, lambda i: F.substr("text", F.floor(room * (i + 0.5) / STRETCHES).cast("int") + 1,
                                                       F.lit(length)))
    rows = usable.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", stretches.alias("stretches")).collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(rows):
        texts.setdefault(row.lang, []).extend(stretch.lower() for stretch in dict.fromkeys(row.stretches))
    common = Counter(c for own in texts.values() for text in own for c in text if c.isalpha())
    letters = "".join(sorted(c for c, _ in sorted(common.items(), key=lambda x: (-x[1], x[0]))[: ALPHABET - 2]))
    roots, tables, states = [], [], 0
    for language in sorted(texts):
        size = sample_symbols // len(texts)
        parts = [_symbols(text, letters)[: 1 + size // len(texts[language])] for text in texts[language]]
        moves = suffix_automaton(np.concatenate(parts)[:size].tolist())
        table = np.full((len(moves), ALPHABET), ~states, np.int32)
        for symbol, target in moves[0].items():
            table[:, symbol] = ~(target + states)
        for state, own in enumerate(moves):
            for symbol, target in own.items():
                table[state, symbol] = target + states
        roots.append(states)
        tables.append(table)
        states += len(moves)
    moves = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)
    return LanguageModel(sorted(texts), letters, np.array(roots, np.int64), moves)


def phrase_counts(symbols: np.ndarray, starts: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Phrases that each text (symbols[starts[i]:starts[i + 1]]) needs in each language.

    All texts advance together by one symbol a step.  A long text is walked in lanes of ``LANE`` symbols,
    each of which opens a phrase of its own.
    """
    lengths = np.diff(starts)
    lanes = -(-lengths // LANE)
    owner = np.repeat(np.arange(len(lengths)), lanes)
    inside = (np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * LANE
    size = np.minimum(lengths[owner] - inside, LANE)
    order = np.argsort(-size, kind="stable")
    at, size = (starts[owner] + inside)[order], size[order]
    state = np.repeat(model.roots[:, None], len(at), axis=1)
    phrases = np.ones(state.shape, np.int32)
    for step, active in enumerate(np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")):
        move = model.moves[state[:, :active] * ALPHABET + symbols[at[:active] + step]]
        ended = move >> 31
        phrases[:, :active] -= ended
        state[:, :active] = move ^ ended
    result = np.zeros((len(model.languages), len(lengths)), np.int64)
    for i in range(len(result)):
        result[i] = np.bincount(owner[order], phrases[i], len(lengths))
    return result


def identify(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and confidence of each text of a column."""
    data, offsets = text_bytes(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    symbols = _symbol_codes(model.letters)[points]
    first = np.zeros(len(symbols) + 1, bool)
    first[place] = True
    keep = (symbols != GAP) | (np.concatenate([[RARE], symbols[:-1]]) != GAP)[: len(symbols)] | first[:-1]
    letters = np.concatenate([[0], np.cumsum(symbols != GAP)])[place]
    starts = np.concatenate([[0], np.cumsum(keep)])[place]
    known = np.diff(letters) > 0
    if not model.languages:
        return np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
    phrases = phrase_counts(symbols[keep], starts, model)
    best = phrases.argmin(axis=0)
    score = 1 / np.exp(np.minimum(phrases.min(axis=0) - phrases, 0)).sum(axis=0)
    return np.where(known, np.array(model.languages, object)[best], UNDETERMINED), np.where(known, score, 0.0)


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows of (doc_id, lang_pred, score), one for each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            language, score = identify(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(language, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose text is in some language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            language, _ = identify(batch.column("text"), shared.value)
            yield batch.filter(pa.array(language != UNDETERMINED))

    return docs.mapInArrow(run, docs.schema)
