"""Repeated passages against a count of all passages, over invented texts."""

import random
from collections import Counter

import numpy as np
import pytest

from geostrata.llm.repeats import equal_passages, find_repeats, without_repeats


def _texts():
    """Invented texts: copies, quoted passages of all lengths, near copies, runs of one letter, short and missing ones."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdeé ", k=6))
    fresh = lambda n: "".join(word() for _ in range(n // 6 + 1))[:n]
    quotes = [fresh(n) for n in (140, 150, 160, 300, 900)]
    texts = [None, "", "short", "x" * 700, "x" * 149 + "y" + "x" * 160, fresh(400) * 3]
    for _ in range(60):
        parts = [fresh(draw.randrange(300)) for _ in range(3)]
        texts.append(parts[0] + draw.choice(quotes) + parts[1] + draw.choice(quotes)[draw.randrange(9):] + parts[2])
    for _ in range(25):
        copy = list(draw.choice(texts[6:40]))
        for _ in range(draw.randrange(4)):
            copy[draw.randrange(len(copy))] = draw.choice("xyz")
        texts.append("".join(copy))
    return texts


@pytest.mark.parametrize("many", [50_000, 2])
def test_repeats_match_a_count_of_all_passages(spark, many):
    texts, length = _texts(), 150
    rows = [(i, t, "aside") for i, t in enumerate(texts)] + [(7, texts[8], "a repeated key"), (None, texts[9], "no key")]
    data = [(t or "").encode() for _, t, _ in rows]
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    expected = []
    for (key, _, aside), d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if times[d[i:i + length]] > 1:
                gone[i:i + length] = True
        expected.append((str(key), aside, bytes(np.frombuffer(d, np.uint8)[~gone]), int((np.diff(np.append(False, gone).astype(int)) == 1).sum())))
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    found = without_repeats(find_repeats(docs, length=length, many=many)).collect()
    assert sorted((str(r.doc_id), r.start, bytes(r.kept), len(r.repeats)) for r in found) == sorted(expected)


def test_columns_find_what_pairs_find():
    draw = np.random.default_rng(3)
    group, width = np.sort(draw.integers(0, 30, 200)), 9
    symbols = draw.choice([1, 2], (200, 2 * width - 2), p=[0.9, 0.1])
    for side in (slice(0, width - 1), slice(width - 1, None)):
        symbols[:, side][np.arange(width - 1) >= draw.integers(4, width, 200)[:, None]] = 256
    found = equal_passages(group, symbols[:, :width - 1], symbols[:, width - 1:])
    for k in range(width):
        whole = [(g, *s[:k], *s[width - 1:2 * width - 2 - k]) for g, s in zip(group, symbols)]
        times = Counter(w for w in whole if 256 not in w[1:])
        assert [times[w] > 1 for w in whole] == found[:, k].tolist()


def test_repeats_of_nothing(spark):
    assert find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
