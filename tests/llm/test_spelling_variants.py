"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import pytest

from pricewise.llm.spelling_variants import document_words, spelling_variants


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(words):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: x if x and counts[x] >= 5 * counts[w] else None for w, x in best.items()}
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (counts[w], len(near[w]), form[w], counts.get(form[w]), root)
    return out


def test_matches_comparing_all_words(spark):
    rng = random.Random(8)
    words = []
    for size in (6, 7, 9):
        for _ in range(6):
            word = "".join(rng.choice("aabcé") for _ in range(size))
            words += [word] * rng.choice([5, 5, 30, 800])
            for _ in range(40):
                k = rng.randrange(size)
                words += [word[:k] + rng.choice(["", "a", "b", "ü", word[k] * 2]) + word[k + 1 :]] * rng.choice([1, 5, 6, 25, 150])
    words += [None, "", "short"] * 9
    found = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == _expected(words)
    assert any(r.form and r.root != r.form for r in found)


def test_words_of_texts(spark):
    rows = [(1, "Garden, GARDEN2garden x-gardens"), (1, "Ébène Été×garden"), (2, None), (None, ""), (3, "short 123456")]
    found = document_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, "garden"), (1, "garden"), (1, "garden"), (1, "gardens"), (1, "Été×garden")]


def test_empty_table_and_useless_ratio(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling_variants(empty).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(empty, ratio=1)
