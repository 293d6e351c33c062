"""Blocks of binned rows, and what is counted and looked up in them, against plain loops."""

import numpy as np
import pandas as pd
import pytest

from pricewise.operators import boosting
from pricewise.operators.boosting import BoostParams, FeatureLayout, column_bins, pack_rows, unpack_block

N = 20_000


def _block(n_levels: int = 3):
    """Random bins of two numeric and four text columns; -1 stands for an unknown level."""
    layout = FeatureLayout(["a", "b"], [np.arange(4.0), np.arange(64.0)], list("cdef"),
                           [[str(k) for k in range(n)] for n in (n_levels, 2, 5000, 1)])
    sizes = np.diff(layout.offsets)
    rng = np.random.default_rng(7)
    bins = np.column_stack([rng.integers(0 if c < 2 else -1, size, N) for c, size in enumerate(sizes)]).astype(np.int32)
    frame = pd.DataFrame({"_bins": [row.tobytes() for row in bins], "_pred": [np.float64(0.5).tobytes()] * N,
                          "_y": rng.normal(size=N), "_fold": rng.integers(0, 3, N)})
    (block,) = pack_rows([frame], layout)
    return layout, np.where(bins < 0, sizes, bins), frame, block


def test_narrow_columns_share_words():
    layout, bins, _, block = _block()
    assert len(block["words"][0]) == 2 * 3 * N          # two bytes for a to d together, e, and f
    words, *_ = unpack_block(next(block.itertuples(index=False, name=None)), layout)
    for c in range(layout.n_cols):
        assert (column_bins(words, layout, c) == bins[:, c]).all()


def _tree(layout, depth: int) -> dict:
    tree = boosting._empty_tree(depth)
    rng = np.random.default_rng(depth)
    inner = 2 ** depth - 1
    tree["col"][:inner] = rng.integers(0, layout.n_cols, inner)
    tree["thr"][:inner] = [rng.integers(0, layout.offsets[c + 1] - layout.offsets[c]) for c in tree["col"][:inner]]
    tree["split"][:inner] = rng.random(inner) < 0.9
    tree["split"][0] = True
    return tree


def _walk(layout, bins, tree, depth: int) -> int:
    node = 0
    for _ in range(depth):
        if tree["split"][node]:
            c, threshold = tree["col"][node], tree["thr"][node]
            left = bins[c] <= threshold if c < layout.n_num else bins[c] != threshold
            node = 2 * node + (1 if left else 2)
    return node


@pytest.mark.parametrize("depth", [0, 1, 3, 5, 8])
def test_rows_reach_the_nodes_of_a_plain_walk(depth):
    layout, bins, _, block = _block()
    words, *_ = unpack_block(next(block.itertuples(index=False, name=None)), layout)
    tree = _tree(layout, max(depth, 1))
    got = boosting._reached(words, tree, layout, depth)
    assert got[:2000].tolist() == [_walk(layout, row, tree, depth) for row in bins[:2000]]


@pytest.mark.parametrize("held", [1 << 24, 0])
@pytest.mark.parametrize("allowed", [None, [True, False, True, True, False, True]])
@pytest.mark.parametrize("depth", [0, 2, 4])
def test_histograms_are_plain_sums(monkeypatch, held, allowed, depth):
    monkeypatch.setattr(boosting, "HELD_ENTRIES", held)
    layout, bins, frame, block = _block()
    tree = _tree(layout, 5)
    nodes = np.array([_walk(layout, row, tree, depth) for row in bins])
    front = sorted(set(nodes[nodes >= 2 ** depth - 1].tolist()))
    models = [(0, BoostParams(), *([np.array(allowed)] if allowed else []))]
    found = pd.concat(boosting._histograms([block], layout, models, {0: tree}, depth, {0: front}, []))
    want: dict = {}
    fit = (frame["_fold"] != 0) & np.isin(nodes, front)
    for node, row, g in zip(nodes[fit], bins[fit], 0.5 - frame["_y"][fit]):
        known = [layout.offsets[c] + v for c, v in enumerate(row)
                 if v < layout.offsets[c + 1] - layout.offsets[c] and (allowed is None or allowed[c])]
        for key in (-1 - node, *(node * layout.width + k for k in known)):
            sums = want.setdefault(int(key), [0.0, 0])
            sums[0] += g
            sums[1] += 1
    got = {r.key: [r.g, r.h] for r in found.itertuples()}
    assert got.keys() == want.keys()
    assert all(got[k][1] == want[k][1] and got[k][0] == pytest.approx(want[k][0], abs=1e-9) for k in want)
