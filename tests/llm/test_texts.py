"""Text operators on small made-up documents, against brute force, exact round trips or held-out rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from heatcast.llm import (bpe, hidden_markov, language, mixing, near_duplicates, order_fingerprint, repeated_passages,
                          toxicity)
from heatcast.llm.words import words_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def frame(spark, texts, langs=None, sources=None):
    """Documents with a column named like a result's, to show that extra columns do no harm."""
    rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else "web", len(t or ""), 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words, letters="abcdefgh"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 120)
    return [base, None, "", "  \n\t", "one", base, base.upper(), base + " and a few more words", "é" * 150, "x " * 3000,
            prose(2, 4000), base[:300] + prose(3, 40), "é" * 150]


def test_languages(spark, odd_texts):
    texts = [prose(i, 60, "abcdef" if i % 2 else "uvwxyz") for i in range(40)]
    docs = frame(spark, texts, ["aa" if i % 2 else "zz" for i in range(40)])
    model = language.train(docs.where("doc_id < 30"))
    found = {r.doc_id: r for r in language.detect_languages(docs, model).collect()}
    assert all(found[i].lang_pred == ("aa" if i % 2 else "zz") and 0 <= found[i].score <= 1 for i in range(40))
    odd = {r.doc_id: r.lang_pred for r in language.detect_languages(frame(spark, odd_texts), model).collect()}
    assert [i for i, lang in odd.items() if lang == "und"] == [1, 2, 3]
    assert language.keep_identified(frame(spark, odd_texts), model).count() == len(odd_texts) - 3
    nothing = language.train(docs.where("false"))
    assert {r.lang_pred for r in language.detect_languages(docs, nothing).collect()} == {"und"}


def test_a_common_notice_does_not_hide_the_language(spark):
    # Two made-up languages, and two in scripts with hundreds of letters, few of them common, whose texts all begin alike.
    notice = prose(0, 400, "klmno ")
    large = [[chr(0x4E00 + 2 * i + odd) for i in range(900) for _ in range(900 // (i + 1))] for odd in (0, 1)]
    letters = ["abcdef", "uvwxyz", *large]
    langs = [f"l{i % 4}" for i in range(80)]
    texts = [f"{notice} {prose(i, 300, letters[i % 4])}" for i in range(60)]
    texts += [prose(i, 60, letters[i % 4]) for i in range(60, 80)]
    docs = frame(spark, texts, langs)
    model = language.train(docs.where("doc_id < 60"))
    found = {r.doc_id: r.lang_pred for r in language.detect_languages(docs.where("doc_id >= 60"), model).collect()}
    assert found == {i: langs[i] for i in range(60, 80)}


def test_columns_named_like_those_in_use_come_through(spark):
    names = ["_runs", "_size", "_key", "_taken", "_finish", "_place", "_copy", "_own"]
    docs = frame(spark, [prose(i % 3, 60) for i in range(6)]).select("*", *[F.lit(i).alias(c) for i, c in enumerate(names)])
    for kept in (mixing.mixed_texts(docs, (1,)), repeated_passages.without_repeats(docs)):
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select(*names).collect()} == {tuple(range(len(names)))}


def test_phrases_are_the_longest_that_occur():
    symbols = [2, 3, 2, 4, 2, 3, 3]
    moves = language.suffix_automaton(symbols)
    known = {tuple(symbols[a:b]) for a in range(7) for b in range(a + 1, 8)}
    for length in range(1, 5):
        for number in range(3**length):
            word = tuple(2 + number // 3**i % 3 for i in range(length))
            state = 0
            for symbol in word:
                state = moves[state].get(symbol) if state is not None else None
            assert (state is not None) == (word in known)


def test_tokens_equal_the_library(odd_texts, spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [*odd_texts, "Don't <|endoftext|>stop 1234 ΑΣ naïve…", prose(5, 500, "aeinorst")]
    for row in bpe.encode_digests(frame(spark, texts), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert {len(r.tokens) for r in bpe.encode_texts(frame(spark, ["", None]), path).collect()} == {0}


def test_toxic_words_are_found_in_unseen_texts(spark, odd_texts):
    texts = [prose(i, 80) + (" grumblesnark" + "aeiou"[i % 5] + " " + prose(i + 500, 5) if i % 3 == 0 else "") for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(100)] + [(3, None)], "doc_id long, toxic int")
    docs = frame(spark, texts)
    rows = toxicity.score_documents(docs, toxicity.train(docs, labels)).where("doc_id >= 100").collect()
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in rows]) > 0.9
    scores = toxicity.score_documents(frame(spark, odd_texts), toxicity.train(docs, labels.where("false"))).collect()
    assert len(scores) == len(odd_texts) and all(0 <= r.score <= 1 for r in scores)


def test_a_very_long_text_takes_no_place_among_the_learned(spark):
    docs = frame(spark, ["word " * 1_200_000] + [prose(i, 80) + " grumblesnark" * (i % 3 == 0) for i in range(1, 60)])
    labels = spark.createDataFrame([(i, int(i > 0 and i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    model, without = toxicity.train(docs, labels), toxicity.train(docs.where("doc_id > 0"), labels)
    assert model.margins.any() and np.array_equal(model.margins, without.margins) and model.bias == without.bias


def test_likelihood(spark, odd_texts):
    docs = frame(spark, odd_texts)
    rows = {r.doc_id: r for r in hidden_markov.learn_and_score(spark, docs, docs.where("doc_id != 7")).collect()}
    counts = Counter()
    for i, text in enumerate(odd_texts):
        if i != 7:
            counts.update([*(text or "").lower().split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(odd_texts):
        words = [*(text or "").lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(words), total)
        assert rows[i].n_known == sum(w in counts for w in words) and math.isclose(rows[i].base_score, base)
        assert rows[i].score < 0


def test_forward_recursion_sums_over_all_paths():
    pick = np.random.default_rng(0)
    start, moves, emission = pick.dirichlet([1] * 2), pick.dirichlet([1] * 2, 2), pick.dirichlet([1] * 3, 2).T
    model, words = hidden_markov.HiddenMarkovModel(start, moves, emission), np.array([0, 2, 1, 1])
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        steps = np.prod([moves[a, b] for a, b in zip(path, path[1:])])
        total += start[path[0]] * steps * np.prod([emission[w, s] for w, s in zip(words, path)])
    assert np.isclose(hidden_markov.forward(words, np.array([0, 4]), model)[0], np.log(total))


def test_mix_meets_its_targets(spark, odd_texts):
    texts = [prose(i, 20 + i) for i in range(60)] + odd_texts
    sources = ["a"] * 40 + ["b"] * 5 + ["c"] * 15 + [None] * len(odd_texts)
    docs = frame(spark, texts, sources=sources)
    rows = mixing.taken_words(docs, (5, 2, 1)).collect()
    size, target, taken = Counter(), {}, Counter()
    for r in rows:
        size[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert len(rows) == len(texts) and math.isclose(sum(target.values()), sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 4 and target[s] <= 3 * size[s] + 1e-6 for s in size)
    mixed = mixing.mixed_texts(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.taken_words(docs.where("false"), (5, 2, 1)).count() == 0


def test_a_source_without_words_leaves_the_mix_to_the_others(spark):
    docs = frame(spark, ["one two three", "four five", None, " \n"], sources=["a", "b", "blank", "blank"])
    rows = {r.doc_id: r for r in mixing.taken_words(docs, (1, 1, 1)).collect()}
    assert len(rows) == 4 and sum(r.taken for r in rows.values()) == 5
    assert [(rows[i].target, rows[i].taken) for i in (2, 3)] == [(0, 0)] * 2
    assert {r.source for r in mixing.mixed_texts(docs, (1, 1, 1)).collect()} == {"a", "b"}


def test_rows_with_nothing_due_are_spread_after_the_served(spark):
    place = mixing.serving_range(F.col("id") % 2, F.lit(1.0), F.col("id"))
    rows = spark.range(2000).select("id", place.alias("place")).collect()
    assert {r.place for r in rows if r.id % 2} == {mixing.RANGES}
    idle = Counter(r.place for r in rows if r.id % 2 == 0)
    assert min(idle) > mixing.RANGES and max(idle.values()) < 10


def test_fingerprints_follow_edits(spark, odd_texts):
    rows = {r.doc_id: r for r in order_fingerprint.compare_with_edited(frame(spark, odd_texts)).collect()}
    order = sorted(range(len(odd_texts)), reverse=True)
    for place, i in enumerate(order):
        text, after = odd_texts[i] or "", odd_texts[order[(place + 1) % len(order)]] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
    assert rows[0].fingerprint == rows[5].fingerprint != rows[6].fingerprint
    assert rows[10].near_edited > 0.15 > rows[10].near_next


@pytest.mark.parametrize("words", [20, 40, 70, 1000])
def test_fingerprints_see_swapped_halves_of_texts_of_any_length(spark, words):
    texts = []
    for i in range(20):
        first, second = prose(100 + i, words // 2), prose(200 + i, words // 2)
        texts += [f"{first} {second}", f"{second} {first}"]
    rows = order_fingerprint.fingerprints(frame(spark, texts), ["doc_id"])
    pairs = rows.alias("x").join(rows.alias("y"), F.expr("y.doc_id = x.doc_id + 1 and x.doc_id % 2 = 0"))
    found = [r[0] for r in pairs.select(order_fingerprint.likeness(F.col("x.fingerprint"), F.col("y.fingerprint"))).collect()]
    assert len(found) == 20 and 0.3 < np.mean(found) < 0.6


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    texts = [*odd_texts, *(prose(9, 60 + i) for i in range(12))]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = min(label[i], label[j])
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, texts), 3, 85).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == label
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.keep_one(frame(spark, texts), 3, 85).count() == len(set(label))


def test_near_duplicates_with_distant_signatures_are_found(spark):
    for seed in range(5000):
        names = [f"w{seed}x{i}" for i in range(100)]
        texts = [" ".join(names[:90]), " ".join(names[:80] + names[90:])]
        marks = near_duplicates.signatures(*near_duplicates.shingle_sets(words_of(pa.array(texts)), 1))
        if (marks[0] != marks[1]).sum() >= 2 * near_duplicates.CHUNKS:
            break
    assert (marks[0] != marks[1]).sum() >= 2 * near_duplicates.CHUNKS
    rows = near_duplicates.near_duplicates(frame(spark, texts), 1, 80).collect()
    assert {r.component_id for r in rows} == {0}


@pytest.mark.parametrize("most", [repeated_passages.MOST_CONTEXTS, 1])
def test_repeated_passages_equal_brute_force(spark, odd_texts, most, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MOST_CONTEXTS", most)
    passage = prose(20, 40)
    texts = [*odd_texts, *(prose(30 + i, 20) + passage[i:] + prose(60 + i, 20) for i in range(6))]
    rows = {r.doc_id: r for r in repeated_passages.repeated_bytes(frame(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone[start : start + 100] = [True] * 100
            seen.add(data[start : start + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (rows[i].n_removed, rows[i].kept_sha256) == (sum(gone), hashlib.sha256(kept).hexdigest())
        assert rows[i].n_spans == sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
