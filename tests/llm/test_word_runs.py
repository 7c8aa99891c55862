"""Runs of repeating words against a comparison of all distances, on texts made up here."""

import random

import numpy as np
import pytest

from riskloom.llm import word_runs


def brute_force(words, least_words, least_repeats):
    found = {}
    for q in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least_words, least_repeats * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def random_words(draw):
    words = [draw.randrange(draw.choice([1, 2, 3, 4])) for _ in range(draw.randint(1, 60))]
    if draw.random() < 0.6:
        start, period = draw.randrange(len(words)), draw.randint(1, 12)
        words = words[:start] + [words[(start + i % period) % len(words)] for i in range(len(words) - start)]
    return words * draw.choice([1, 1, 2])


@pytest.mark.parametrize("least", [(24, 3), (6, 2), (4, 3), (9, 4)])
def test_runs_equal_a_comparison_of_all_distances(least):
    draw = random.Random(str(least))
    for _ in range(800):
        words = random_words(draw)
        assert word_runs.find_runs(np.array([*words, -1]), *least) == brute_force(words, *least)


def test_suffixes_and_common_prefixes():
    symbols = np.array([*random.Random(5).choices(range(2), k=300), *[1] * 90, -1])
    order, rank = word_runs.suffix_array(symbols)
    suffixes = [symbols[k:].tolist() for k in range(len(symbols))]
    assert order.tolist() == sorted(range(len(symbols)), key=suffixes.__getitem__)
    assert rank[order].tolist() == list(range(len(symbols)))

    def shared(a, b):
        return next(k for k, (x, y) in enumerate(zip(a, b)) if x != y)

    expected = [shared(suffixes[a], suffixes[b]) for a, b in zip(order[:-1], order[1:])]
    assert word_runs.common_prefixes(symbols, order)[1:].tolist() == expected


def test_texts_and_their_digests(spark):
    line = "one two three four five six seven eight nine ten "
    texts = [line, line * 3, f"start {line * 4}end", "ha " * 100_000, None, "", " \n", line * 3, f"x {line * 3} {'ja ' * 30}"]
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = {r.doc_id: r.found for r in docs.select("doc_id", word_runs.word_runs("text").alias("found")).collect()}
    runs = {k: [tuple(run) for run in found.runs] for k, found in rows.items()}
    assert runs == {0: [], 1: [(0, 30, 10)], 2: [(1, 40, 10)], 3: [(0, 100_000, 1)], 4: [], 5: [], 6: [], 7: [(0, 30, 10)],
                    8: [(1, 30, 10), (31, 30, 1)]}
    kept = [line.strip(), line.strip(), f"start {line}end", "ha", "", "", "", line.strip(), f"x {line}ja"]
    assert [rows[k].collapsed for k in range(len(texts))] == kept
    best = {r.doc_id: tuple(r)[1:6] for r in word_runs.run_digests(docs).collect()}
    assert best[8] == (2, 31, 30, 1, 30_000) and best[4] == (0, None, None, None, None) and best[2] == (1, 1, 40, 10, 4000)
    assert word_runs.run_digests(docs.limit(0)).count() == 0
