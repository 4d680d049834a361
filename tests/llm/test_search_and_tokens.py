"""Lexical search, fill-in-middle and token files on small made-up texts, against plain Python versions."""

from __future__ import annotations

import math
import os
import random
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatcast.llm import fill_in_middle, lexical_search, token_files

SCHEMA = "doc_id long, text string, score double, rank int, n long, ids string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def frame(spark, rows):
    """Documents with columns named like a result's, to show that extra columns do no harm."""
    return spark.createDataFrame([(i, t, 0.5, 1, 1, "x") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    words = ["Été", "the", "a1", "b-b", "ÀÀ", "日本", "x"] + ["".join(pick.choices("abcde", k=4)) for _ in range(60)]
    weights = [9, 20, 9, 5, 2, 1, 1] + [1] * 60
    made = [" ".join(pick.choices(words, weights, k=pick.choice((1, 8, 30)))) for _ in range(300)]
    return [None, "", " .\n", "the " * 4000, *made, *made[:40], "A<P>b", "\n\n😀 two\n\nlines é\n"]


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def best(docs, items, k):
    """Scores by their definition, document by document."""
    counts = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    total, length = len(counts), sum(sum(c.values()) for c in counts.values())
    holders = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = {}
        for i, own in counts.items():
            m = 25 + 75 * sum(own.values()) * total // length
            scores[i] = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1)))
                            * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in terms(text) if t in own)
        ahead = sorted((-s, i) for i, s in scores.items() if s)[:k]
        found += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(ahead)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block", [4096, 7])
def test_search_equals_scoring_every_document(spark, texts, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", block)
    docs = list(enumerate(texts))
    items = [(i, t) for i, t in enumerate(texts[:60])] + [(None, "the été"), (5, texts[5]), (7, "unheard of")]
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("term", F.lit(1))
    got = lexical_search.search(frame(spark, docs + docs[:100]), asked, 5)
    want = best(docs, list(dict.fromkeys(items)), 5)
    assert sorted(map(tuple, got.collect()), key=str) == want and len(want) > 200


def test_search_in_nothing(spark, texts):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical_search.search(frame(spark, []), items).count() == 0
    assert lexical_search.search(frame(spark, [(1, "the"), (None, "the")]), items).count() == 1
    assert lexical_search.search(frame(spark, [(1, "the")]), items.where("false")).count() == 0


@pytest.mark.parametrize("unit,pattern", [("character", r"(?s)."), ("word", r"(?a)[ \t-\r]*[^ \t-\r]+[ \t-\r]*"), ("line", r"[^\n]*\n|[^\n]+")])
def test_cuts_stand_at_units(spark, texts, monkeypatch, unit, pattern):
    monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", 16)
    rows = fill_in_middle.fill_in_middle(frame(spark, enumerate(texts)), plain_percent=0, unit=unit)
    forms = Counter()
    for r in rows.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect():
        text = texts[r.doc_id] or ""
        units = re.findall(pattern, text) if text.strip(" \t\n") else [text] * bool(text)
        if unit == "character":
            units = list(text)
        forms[r.form] += 1
        assert r.back == text and (r.n == len(units) or unit == "line"), (text, r.n)
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and (not text or "<P>" in text)
        else:
            edges = {0} | set(np.cumsum([len(u) for u in units]).tolist())
            assert {r.prefix_chars, r.prefix_chars + r.middle_chars} <= edges
            assert len(r.output) == len(text) + 9 and r.output.startswith("<P>" if r.form == "psm" else "<S>")
    assert forms["psm"] > 2 * forms["spm"] > 50 and forms["plain"] == 3


def test_fenwick_tree_finds_every_place(monkeypatch):
    for size, block in ((1, 4), (40, 4), (33, 8), (64, 1)):
        monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", block)
        draw = np.random.default_rng(size)
        points = draw.random(size) < 0.7
        units = points & (draw.random(size) < 0.4)
        tree, starts = fill_in_middle.BlockCounts(units, points), [*np.flatnonzero(units), size]
        for number, at in enumerate(starts):
            assert tree.locate(number) == (at, points[:at].sum())


def test_wavelet_matrix():
    draw = np.random.default_rng(5)
    for size, most in ((1, 3), (700, 2), (5000, 40), (3000, 65536), (900, 100000)):
        ids = (draw.integers(0, most, size) // draw.integers(1, 4)).astype(np.uint32 if most > 65536 else np.uint16)
        matrix = token_files.WaveletMatrix.of(ids)
        assert np.array_equal(matrix.ids(), ids)
        for place in draw.integers(0, size, 20):
            token = int(ids[place])
            assert matrix.token(int(place)) == token
            assert matrix.count(token) == (ids == token).sum()
            assert np.array_equal(matrix.places(token), np.flatnonzero(ids == token))
        assert matrix.count(1) == (ids == 1).sum()


def test_token_files_hold_what_the_library_encodes(spark, texts, tmp_path, monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = "".join(random.Random(1).choices("ab1' \n\t\r\x0b\x1c\x1d\x85\xa0  .?é中٣'😀", k=4000))
    rows = list(enumerate([*texts, "a <|endoftext|> b", odd, "long" * 50]))
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 3000)
    token_files.write_tokens(frame(spark, reversed(rows)), path, f"{tmp_path}/files", 2)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows}
    starts = np.cumsum([0, *map(len, ids.values())])
    got = {r.doc_id: r for r in token_files.read_tokens(spark, f"{tmp_path}/files").collect()}
    assert len(got) == len(rows)
    for i, own in ids.items():
        assert got[i].start == starts[i] and np.frombuffer(got[i].ids, "<u4").tolist() == own
    token = ids[3][0]
    places = {(r.doc_id, r.place) for r in token_files.occurrences(spark, f"{tmp_path}/files", token).collect()}
    assert places == {(i, p) for i, own in ids.items() for p, x in enumerate(own) if x == token}
    assert len([f for f in os.listdir(f"{tmp_path}/files") if f.endswith(".parquet")]) > 3
    token_files.write_tokens(frame(spark, []), path, f"{tmp_path}/none", 2)
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_a_very_long_text_takes_little_memory():
    # In a process of its own, which measures how far hashing 64 MiB of words raises its peak.
    code = """
import resource, pyarrow as pa
from heatcast.llm.words import words_of
text = pa.array(["lorem " * (11 << 20)])
words_of(text.slice(0, 0))
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
assert len(words_of(text).hashes) == 11 << 20
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) >> 10)
"""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=root, check=True)
    assert int(done.stdout) < 500
