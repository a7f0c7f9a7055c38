"""Spelling variants against brute force over all pairs, on small texts made up here."""

import collections
import re
import zlib

import numpy as np
import pytest

from cartlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def brute_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("piece", [spelling.BLOCKS_PER_PIECE, 40])
def test_variants_match_all_pairs(spark, monkeypatch, piece):
    monkeypatch.setattr(spelling, "BLOCKS_PER_PIECE", piece)
    rng = np.random.default_rng(5)
    counts = collections.Counter()
    for _ in range(250):
        word = "".join(rng.choice(list("abeéÿÀ"), rng.integers(5, 9)))
        counts[word] += int(rng.integers(1, 900))
        for _ in range(3):  # slips of it, and slips of slips
            at, how = int(rng.integers(len(word))), rng.integers(3)
            word = word[:at] + ("" if how == 0 else rng.choice(list("abeé"))) + word[at + (how != 1):]
            counts[word] += int(rng.integers(1, 60))
    counts |= {"aabbb": 8, "abbb": 4, "aabb": 4, "é" * 70: 9, "é" * 71: 90, "é" * 69 + "x": 3, "x": 5}
    df = spark.createDataFrame([*counts.items(), (None, 4), ("none", None)], "word string, n long")
    got = spelling.spelling_variants(df).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == brute_variants(counts)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([("alone", 3)], "word string, n long")).count() == 1


def test_word_counts_match_python(spark):
    rows = [(1, "Straße café CAFÉ naïve\nnaïve2word x-ray École Hello hello HELLO", "a"), (2, None, "a"), (3, "", None),
            (None, "words without any id, words", "a"), (1, "hello " * 50_000, "b"), (4, "日本 ×÷ÿÿÿÿ letters", "c")]
    rows += [(i, " ".join(f"word{'abcdefgh'[k % 8]}{'xyz'[i % 3]}" for k in range(40)), "n") for i in range(5, 60)]
    df = spark.createDataFrame(rows, "doc_id int, text string, word string")
    counts = collections.Counter()
    for i, text, _ in rows:
        for raw in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]+", lambda m: m[0].lower(), raw)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            if h % 97 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    wanted = {(w, n) for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert {tuple(r) for r in spelling.word_counts(df, slip_every=97).collect()} == wanted
