"""Hard negatives against a search that scores everything."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.llm import hard_negatives as module
from pricewise.llm.hard_negatives import CoverTree, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def _expected(rows):
    best = {}
    for key, vector, label, _ in rows:
        if key is None or vector is None or label is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        best[key] = min(row, best.get(key, row))
    out = set()

    def score(a, b):
        return sum(x * y for x, y in zip(best[a][1], best[b][1]))

    for a in (k for k in best if k % 10 == 0):
        ranked = sorted((k for k in best if k != a), key=lambda k: (-score(a, k), k))
        for p in [k for k in ranked if best[k][0] == best[a][0]][:5]:
            top = score(a, p)
            near = [k for k in ranked if best[k][0] != best[a][0] and 80 * top <= 100 * score(a, k) <= 100 * top]
            out |= {(a, p, i, k, top, score(a, k)) for i, k in enumerate(near[:5], 1)}
    return out


@pytest.mark.parametrize("block", [40, 4096])
def test_matches_scoring_everything(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rng = random.Random(block)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(300):
        vector = [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]
        rows.append((i, centres[0] if i % 4 == 0 else vector, rng.randrange(3), "x"))  # many equal vectors
    rows += [(301, None, 1, "x"), (302, centres[1], None, None), (303, [math.nan] * 6, 1, "x"), (304, [None, *centres[1][1:]], 1, "x")]
    rows += [(305, centres[2][:3], 1, "x"), (306, [], 2, "x"), (310, centres[3], 2, "x"), (310, centres[2], 1, "x"), (310, centres[2], 1, "x")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _expected(rows)


def test_tree_skips_nodes_and_misses_nothing():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 8)) * 300
    vectors = np.floor(np.repeat(centres, 200, axis=0) + rng.normal(size=(4000, 8)) * 9)
    ids, labels = np.arange(4000), rng.integers(0, 2, 4000)
    tree = CoverTree(ids, labels, vectors)
    assert tree.root.children
    queries, low, high = vectors[::400], np.full(10, 1000), np.full(10, 500_000)
    query, found, score = tree.search(queries, ids[::400], labels[::400], low, high, False, 5)
    for k in range(10):
        scores = (vectors @ queries[k]).astype(int)
        right = np.flatnonzero((labels != labels[400 * k]) & (scores >= 1000) & (scores <= 500_000))
        best = right[np.lexsort((right, -scores[right]))][:5]
        assert set(found[query == k]) == set(best) and set(score[query == k]) == set(scores[best])


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
