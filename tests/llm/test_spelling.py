"""Spelling variants against a comparison of all pairs of words, on texts made up here."""

import random
import re
from collections import Counter

import pandas as pd
import pytest

from riskloom.llm import spelling

LETTERS = "abcxyzéÉàZ"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_force(texts, least_letters=6, least_count=5, times=5):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    forms, rows = {}, set()
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if one_edit(w, v))
        forms[w] = (near[0][1] if near and -near[0][0] >= times * n else None, len(near))
    for w, n in words.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        form, n_near = forms[w]
        rows.add((w, form, root, n, n_near, words.get(form)))
    return rows


@pytest.fixture(scope="module")
def texts():
    draw, words = random.Random(7), []
    for _ in range(60):
        word = "".join(draw.choices(LETTERS, k=draw.randint(5, 9)))
        for size in (1000, 150, 20, 5):
            words += [word] * draw.randint(size // 2, size)
            k = draw.randrange(len(word))
            word = draw.choice([word[:k] + word[k + 1:], word[:k] + draw.choice(LETTERS) + word[k:], word[:k] + draw.choice(LETTERS) + word[k + 1:]])
    draw.shuffle(words)
    return [" ".join(words[k::500]) for k in range(500)] + [None, "", "ab, 12;", "tested-testedĀtested " * 3, "same" * 5000]


def test_variants_equal_a_comparison_of_all_pairs(spark, texts):
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    found = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    expected = brute_force(texts)
    assert len(found) == len(expected) and set(found) == expected
    assert any(root not in (word, form) for word, form, root, *_ in found)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def own_key(word):
    (_, keys, _), = spelling.one_edit_around(pd.Series([word]))
    return int(keys[0])


def test_lists_hold_every_string_one_edit_away():
    words = pd.Series(["planted", "a", "éà", "planter"])
    found = {words[p]: (key, {*row}) for places, keys, rows in spelling.one_edit_around(words)
             for p, key, row in zip(places, keys.tolist(), rows.tolist())}
    letters = {own_key(c): c for c in map(chr, range(97, 123))}
    assert len(letters) == spelling.SYMBOLS
    for word, (own, around) in found.items():
        edits = {word[:k] + c + word[k + skip:] for k in range(len(word) + 1) for c in ["", *letters.values()] for skip in (0, 1)}
        assert around == {own_key(e) for e in edits if e} | ({0} if len(word) == 1 else set()) and own in around
