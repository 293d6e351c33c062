"""Penalised gradient-boosted regression trees, trained data-parallel on Spark.

Objective (squared error, per tree): with g = p - y and h = 1 per row, and
G, H their sums in a node,

    T(G)  = sign(G) * max(|G| - reg_alpha, 0)
    S     = T(G)^2 / (H + reg_lambda)
    gain  = S(left) + S(right) - S(node)      (split if gain > gamma and
                                                each child has H >= min_child_weight)
    leaf  = -learning_rate * T(G) / (H + reg_lambda)
    prediction = base_score + sum of leaves

Execution: rows are binned once (numeric features by quantile edges, or by
their distinct values when they have few; categorical columns by level index)
and cached in blocks of some megabytes that hold them column by column, with a few
columns in each word, so that no step handles single rows.  Each tree level is one Spark job: every task
builds gradient histograms for its rows (numpy, map-side), the histograms are
shuffled by (model, node block), and each group finds its nodes' best splits.
Only the winning splits reach the driver -- a size bounded by the model, never
by the data.  Every few trees the predictions in the blocks are updated.  Many
models (grid candidates x folds) train in the same pass over the rows, each with
its own held-out fold.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.operators.trees import NODE_COLUMNS, TreeModel
from pricewise.session import ship_package, spread

DEFAULT_MAX_BINS = 64
#: Binned columns share words of so many bits; a column that needs more has a word of its own.
WORD_BITS = 12


@dataclass(frozen=True)
class BoostParams:
    learning_rate: float = 0.1
    max_depth: int = 3
    n_trees: int = 100
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0
    base_score: float = 0.5
    gamma: float = 0.0
    min_child_weight: float = 1.0

    def settings(self) -> dict:
        return dict(learning_rate=self.learning_rate, max_depth=self.max_depth, n_trees=self.n_trees,
                    reg_alpha=self.reg_alpha, reg_lambda=self.reg_lambda, base_score=self.base_score)


@dataclass
class FeatureLayout:
    """Binning of the inputs: numeric features with ascending bin edges
    (bin j holds edges[j] <= x < edges[j+1]), categorical columns with levels."""

    numeric: list[str]
    edges: list[np.ndarray]
    categorical: list[str] = field(default_factory=list)
    levels: list[list[str]] = field(default_factory=list)

    def __post_init__(self):
        sizes = [len(e) for e in self.edges] + [len(lv) for lv in self.levels]
        self.offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.width = int(self.offsets[-1])
        self.n_num = len(self.numeric)
        self.n_cols = len(self.numeric) + len(self.categorical)
        seg = np.zeros(self.width, dtype=np.int64)
        for i in range(self.n_cols):
            seg[self.offsets[i]:self.offsets[i + 1]] = i
        self.segment = seg
        self.is_num_key = seg < self.n_num
        most = [len(e) - 1 for e in self.edges] + [len(lv) for lv in self.levels]   # the last one stands for unknown levels
        self.bits = [int(v).bit_length() for v in most]
        self.words: list[list[int]] = []            # columns of each word, from its lowest bits on
        self.place = [(0, 0)] * self.n_cols         # word and first bit of each column
        used: list[int] = []
        for c in sorted(range(self.n_cols), key=lambda c: -self.bits[c]):    # wide ones first leaves the fewest gaps
            word = next((w for w, bits in enumerate(used) if bits + self.bits[c] <= WORD_BITS), len(used))
            if word == len(used):
                self.words.append([])
                used.append(0)
            self.words[word].append(c)
            self.place[c] = (word, used[word])
            used[word] += self.bits[c]


def _running_sums(v: np.ndarray, layout: FeatureLayout) -> np.ndarray:
    """Prefix sums along the keys of each numeric feature."""
    sums = np.empty_like(v)
    for first, last in zip(layout.offsets[:layout.n_num], layout.offsets[1:]):
        np.cumsum(v[:, first:last], axis=1, out=sums[:, first:last])
    return sums


def _soft(g: np.ndarray, alpha: float) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - alpha, 0.0)


def _score(g, h, alpha, lam):
    t = np.abs(g)
    if alpha:
        t -= alpha
        np.maximum(t, 0.0, out=t)
    t *= t
    t /= h + lam
    return t


def best_splits(layout: FeatureLayout, G: np.ndarray, H: np.ndarray, hist_g: np.ndarray, hist_h: np.ndarray,
                p: BoostParams, allowed: np.ndarray | None = None) -> tuple:
    """Best split per node.  ``hist_*`` are (nodes, width); ``G``/``H`` node totals.

    Returns (gain, key, GL, HL, GR, HR), key -1 where no valid split exists.
    Ties (within 1e-9 relative) go to the lowest key: lowest feature, then bin."""
    n = int(layout.offsets[layout.n_num])   # keys of numeric features come first
    gl, hl = np.empty_like(hist_g), np.empty_like(hist_h)
    gl[:, :n], hl[:, :n] = _running_sums(hist_g[:, :n], layout), _running_sums(hist_h[:, :n], layout)
    np.subtract(G[:, None], hist_g[:, n:], out=gl[:, n:])
    np.subtract(H[:, None], hist_h[:, n:], out=hl[:, n:])
    valid = (hl >= p.min_child_weight) & (hl <= (H - p.min_child_weight)[:, None])
    valid[:, layout.offsets[1:layout.n_num + 1] - 1] = False   # the last bin has nothing to its right
    if allowed is not None:
        valid &= allowed[layout.segment]
    # Most keys of a small node hold none of its rows, so only the others are scored.
    where = np.flatnonzero(valid)
    node = where // layout.width
    left_g, left_h = gl.ravel()[where], hl.ravel()[where]
    gain = _score(left_g, left_h, p.reg_alpha, p.reg_lambda)
    gain += _score(G[node] - left_g, H[node] - left_h, p.reg_alpha, p.reg_lambda)
    gain -= _score(G, H, p.reg_alpha, p.reg_lambda)[node]
    top, key = np.full(len(G), -np.inf), np.zeros(len(G), dtype=np.int64)
    some, first = np.unique(node, return_index=True)
    if len(some):
        top[some] = np.maximum.reduceat(gain, first)
    best = np.flatnonzero(gain >= (top - 1e-9 * np.abs(top))[node])
    some, first = np.unique(node[best], return_index=True)
    key[some] = where[best[first]] % layout.width
    ok = np.isfinite(top) & (top > p.gamma)
    rows = np.arange(len(G))
    gl, hl = gl[rows, key], hl[rows, key]
    return np.where(ok, top, np.nan), np.where(ok, key, -1), gl, hl, G - gl, H - hl


def leaf_value(G, H, p: BoostParams):
    return -p.learning_rate * _soft(G, p.reg_alpha) / (H + p.reg_lambda)


# ----------------------------------------------------------------------------
# per-task helpers (run in executors)


#: Binned rows in blocks: words of bins and running predictions column by column, labels and folds.
BLOCK_SCHEMA = "words binary, pred binary, y binary, fold binary"
BLOCK_BYTES = 4 << 20


def word_type(layout: FeatureLayout) -> type:
    return np.uint16 if max(layout.bits, default=0) <= 16 else np.uint32


def _words(pdf: pd.DataFrame, layout: FeatureLayout) -> np.ndarray:
    """Bins of a frame of binned rows as (word, row)."""
    bins = np.frombuffer(b"".join(pdf["_bins"]), dtype=np.int32).reshape(len(pdf), layout.n_cols)
    words = np.zeros((len(layout.words), len(pdf)), dtype=word_type(layout))
    for c, (word, first) in enumerate(layout.place):
        size = layout.offsets[c + 1] - layout.offsets[c]
        words[word] |= np.where(bins[:, c] >= 0, bins[:, c], size).astype(words.dtype) << first
    return words


def column_bins(words: np.ndarray, layout: FeatureLayout, c: int) -> np.ndarray:
    """The bin of each row in one column; the number of levels stands for a level that the layout lacks."""
    word, first = layout.place[c]
    return words[word] >> first & (1 << layout.bits[c]) - 1


def pack_rows(batches, layout: FeatureLayout):
    """Binned rows (see ``bin_rows``) as blocks."""
    most = max(1, BLOCK_BYTES // (max(1, len(layout.words)) * np.dtype(word_type(layout)).itemsize))

    def block(frames: list) -> pd.DataFrame:
        words = np.concatenate([f[0] for f in frames], axis=1)
        preds = np.concatenate([f[1] for f in frames])
        return pd.DataFrame({"words": [words.tobytes()], "pred": [preds.T.tobytes()],
                             "y": [np.concatenate([f[2] for f in frames]).tobytes()],
                             "fold": [np.concatenate([f[3] for f in frames]).tobytes()]})

    waiting, n = [], 0
    for pdf in batches:
        if len(pdf):
            waiting.append((_words(pdf, layout), *_decode_preds(pdf)))
            n += len(pdf)
        if n >= most:
            yield block(waiting)
            waiting, n = [], 0
    if waiting:
        yield block(waiting)


def unpack_block(block: tuple, layout: FeatureLayout) -> tuple:
    """(words, predictions, labels, folds) of a block; the first two have a row for each word or model."""
    words, preds, y, fold = (np.frombuffer(v, dtype=kind) for v, kind in zip(block, (word_type(layout), np.float64, np.float64, np.int64)))
    return words.reshape(len(layout.words), len(y)), preds.reshape(-1, len(y)).copy(), y, fold


#: Down to this depth, all rows take all tests of a tree, which is faster than to pick the rows of each node.
TESTED_DEPTH = 5


def _reached(words: np.ndarray, tree: dict, layout: FeatureLayout, depth: int) -> np.ndarray:
    """The node at ``depth``, or the leaf above it, that each row reaches."""
    def below(node: int, levels: int):
        if not levels or not tree["split"][node]:
            return np.uint8(node)
        c, threshold = tree["col"][node], int(tree["thr"][node])     # a plain number keeps the small type of the bins
        v = column_bins(words, layout, c)
        right = v > threshold if c < layout.n_num else v == threshold
        yes, no = below(2 * node + 1, levels - 1), below(2 * node + 2, levels - 1)
        return yes ^ ((yes ^ no) & np.negative(right.astype(np.uint8)))      # np.where, but several times faster

    node = np.broadcast_to(below(0, min(depth, TESTED_DEPTH)), words.shape[1:])
    if depth > TESTED_DEPTH:
        word, first = np.array(layout.place).T
        mask, rows = (1 << np.array(layout.bits)) - 1, np.arange(words.shape[1])
        node = node.astype(np.int64)
        for _ in range(depth - TESTED_DEPTH):
            c, threshold = tree["col"][node], tree["thr"][node]
            v = words[word[c], rows] >> first[c] & mask[c]
            left = np.where(c < layout.n_num, v <= threshold, v != threshold)
            node = np.where(tree["split"][node], 2 * node + 2 - left, node)
    return node


def _add_tree(pred: np.ndarray, words: np.ndarray, tree: dict, layout: FeatureLayout) -> None:
    pred += tree["leaf"][_reached(words, tree, layout, tree["depth"])]


def _empty_tree(depth: int) -> dict:
    size = 2 ** (depth + 1) - 1
    return dict(col=np.zeros(size, dtype=np.int64), thr=np.zeros(size, dtype=np.int64),
                split=np.zeros(size, dtype=bool), leaf=np.zeros(size), depth=depth)


#: Partial sums of gradients and counts: of the rows of a node with one feature value
#: (key = node * width + value), or of all rows of a node (key = -1 - node).
HIST_SCHEMA = "m int, blk int, key long, g double, h double"

SPLIT_SCHEMA = ("m int, node int, G double, H double, gain double, key long, "
                "gl double, hl double, gr double, hr double")

# Nodes per reduce group: a group's histogram is bounded by this x keys.
BLOCK_BITS = 5


# Most histogram entries that a task gathers over its blocks before it passes them on.
HELD_ENTRIES = 1 << 24


def node_histogram(words, g, layout, slot: np.ndarray, n: int, allowed, counts: np.ndarray | None = None) -> tuple:
    """Sums of gradients and numbers of rows by (node, key), for rows of ``n`` nodes.  Known
    ``counts`` of rows by (node, key) are taken as they are.

    The values of a whole word are counted at once, and its columns are sums of these counts.
    With few rows for each node, that takes longer than to count each column."""
    hist_g, hist_h = np.zeros((n, layout.width)), np.zeros((n, layout.width)) if counts is None else counts
    wanted_sums = [(hist_g, g)] if counts is not None else [(hist_g, g), (hist_h, None)]
    slot = slot.astype(np.int64)

    def count(values: np.ndarray, columns: list) -> None:
        bits = [layout.bits[c] for c in columns]
        flat = values.astype(np.int64)
        if n > 1:
            flat += slot << sum(bits)
        for hist, weights in wanted_sums:
            sums = np.bincount(flat, weights, n << sum(bits))
            for c, size in zip(columns, bits):           # from the lowest bits on, each column is summed up and left out of the rest
                if allowed is None or allowed[c]:
                    first, last = layout.offsets[c], layout.offsets[c + 1]
                    hist[:, first:last] = sums.reshape(n, -1, 1 << size).sum(axis=1)[:, :last - first]
                if c != columns[-1]:
                    sums = sums.reshape(-1, 1 << size).sum(axis=1)

    for word, columns in enumerate(layout.words):
        wanted = [c for c in columns if allowed is None or allowed[c]]
        if len(wanted) > 1 and n << WORD_BITS <= len(g):
            count(words[word], columns)
        else:
            for c in wanted:
                count(column_bins(words, layout, c), [c])
    return np.bincount(slot, g, n), np.bincount(slot, None, n).astype(float), hist_g, hist_h


def _histogram_rows(m: int, nodes: np.ndarray, sums: list, width: int) -> pd.DataFrame:
    tot_g, tot_h, hist_g, hist_h = sums
    seen = np.flatnonzero(tot_h)
    slot, key = np.nonzero(hist_h)
    return pd.DataFrame({
        "m": m, "blk": np.concatenate((nodes[seen], nodes[slot])) >> BLOCK_BITS,
        "key": np.concatenate((-1 - nodes[seen], nodes[slot] * width + key)),
        "g": np.concatenate((tot_g[seen], hist_g[slot, key])), "h": np.concatenate((tot_h[seen], hist_h[slot, key]))})


def _histograms(batches, layout, models, trees: dict, depth: int, frontier: dict, pending: list):
    """Partial gradient histograms of this task's rows for the ``frontier`` nodes of each model.
    ``pending`` trees are not yet part of the stored predictions."""
    held: dict = {}
    gather = sum(map(len, frontier.values())) * layout.width <= HELD_ENTRIES
    for pdf in batches:
        for packed in pdf.itertuples(index=False, name=None):
            words, preds, y, fold = unpack_block(packed, layout)
            for m, tree in pending:
                _add_tree(preds[m], words, tree, layout)
            for m, front in frontier.items():
                holdout, _, *allowed = models[m]
                slots = np.full(len(trees[m]["split"]), -1, dtype=np.int32)
                slots[front] = np.arange(len(front))
                slot = slots[_reached(words, trees[m], layout, depth)]
                rows = np.flatnonzero((slot >= 0) & (fold != holdout))
                if not len(rows):
                    continue
                nodes, slot = np.asarray(front, dtype=np.int64), slot[rows]
                if not gather:
                    found, slot = np.unique(slot, return_inverse=True)
                    nodes = nodes[found]
                sums = node_histogram(words.take(rows, axis=1), (preds[m] - y)[rows], layout, slot, len(nodes), *(allowed or [None]))
                if not gather:
                    yield _histogram_rows(m, nodes, sums, layout.width)
                elif m not in held:
                    held[m] = sums
                else:
                    for whole, part in zip(held[m], sums):
                        whole += part
    for m, sums in held.items():
        yield _histogram_rows(m, np.asarray(frontier[m], dtype=np.int64), sums, layout.width)


def _find_splits(pdf: pd.DataFrame, layout, models) -> pd.DataFrame:
    """Pick the best split of every node of a block from its summed histogram."""
    m = int(pdf["m"].iloc[0])
    params = models[m][1]
    allowed = models[m][2] if len(models[m]) > 2 else None
    width = layout.width
    keys, g, h = (pdf[c].to_numpy() for c in ("key", "g", "h"))
    whole = np.flatnonzero(keys < 0)
    whole = whole[np.argsort(-keys[whole])]
    nodes, G, H = -1 - keys[whole], g[whole], h[whole]
    part = keys >= 0
    flat = np.searchsorted(nodes, keys[part] // width) * width + keys[part] % width
    hist_g, hist_h = np.zeros((len(nodes), width)), np.zeros((len(nodes), width))
    hist_g.ravel()[flat], hist_h.ravel()[flat] = g[part], h[part]
    gain, key, gl, hl, gr, hr = best_splits(layout, G, H, hist_g, hist_h, params, allowed)
    return pd.DataFrame({"m": m, "node": nodes.astype(np.int32), "G": G, "H": H, "gain": gain, "key": key,
                         "gl": gl, "hl": hl, "gr": gr, "hr": hr})


def _update_blocks(batches, layout, pending):
    """Add finished trees' leaf values to the predictions in the blocks."""
    for pdf in batches:
        for packed in pdf.itertuples(index=False, name=None):
            words, preds, _, _ = unpack_block(packed, layout)
            for m, tree in pending:
                _add_tree(preds[m], words, tree, layout)
            yield pd.DataFrame([(packed[0], preds.tobytes(), *packed[2:])], columns=pdf.columns)


def _predict_rows(batches, layout, trees):
    """Binned rows with the leaf values of all ``trees`` in their predictions."""
    for pdf in batches:
        if len(pdf):
            words, preds = _words(pdf, layout), _decode_preds(pdf)[0].T.copy()
            for m, tree in trees:
                _add_tree(preds[m], words, tree, layout)
            pdf = pdf.assign(_pred=[row.tobytes() for row in preds.T])
        yield pdf


def error_sums(y: np.ndarray, p: np.ndarray) -> tuple:
    """Rows, and sums of labels and errors from which ``RoundErrors`` derives its metrics."""
    e = p - y
    return (len(y), float(y.sum()), float((y * y).sum()), float((e * e).sum()), float(np.abs(e).sum()), float(e.sum()))


class RoundErrors:
    """Errors of a model after some round, on its held-out rows and on those it was fitted to."""

    COLUMNS = ["round", "held_out", "n", "sy", "syy", "see", "sae", "se"]
    SCHEMA = "round int, held_out boolean, n long, sy double, syy double, see double, sae double, se double"

    def __init__(self):
        self.sums = {True: np.zeros(6), False: np.zeros(6)}

    def add(self, row) -> None:
        self.sums[row["held_out"]] += [row[c] for c in self.COLUMNS[2:]]

    def _mean(self, k: int, held_out: bool = True) -> float:
        sums = self.sums[held_out]
        return float(sums[k] / sums[0]) if sums[0] else float("nan")

    @property
    def n(self) -> int:
        return int(self.sums[True][0])

    @property
    def n_fit(self) -> int:
        return int(self.sums[False][0])

    @property
    def r2(self) -> float:
        spread = self._mean(2) - self._mean(1) ** 2
        error = self._mean(3)
        return (1.0 if error == 0 else 0.0) if spread <= 0 else 1.0 - error / spread

    @property
    def rmse(self) -> float:
        return self._mean(3) ** 0.5

    @property
    def fit_rmse(self) -> float:
        return self._mean(3, held_out=False) ** 0.5

    @property
    def mean_absolute_error(self) -> float:
        return self._mean(4)

    @property
    def bias(self) -> float:
        return self._mean(5)


def _error_sums(batches, layout, models, trees, rounds):
    """Sums of errors of each model after each of ``rounds``, from blocks without any tree."""
    for pdf in batches:
        for packed in pdf.itertuples(index=False, name=None):
            words, preds, y, fold = unpack_block(packed, layout)
            rows = []
            for m, spec in enumerate(models):
                sides = [(held_out, np.flatnonzero((fold == spec[0]) == held_out)) for held_out in (True, False)]
                for t, tree in enumerate(trees[m], start=1):
                    _add_tree(preds[m], words, tree, layout)
                    if t in rounds:
                        rows += [(m, t, held_out, *error_sums(y[side], preds[m][side])) for held_out, side in sides if len(side)]
            yield pd.DataFrame(rows, columns=["m", *RoundErrors.COLUMNS])


def _decode_preds(pdf):
    preds = np.frombuffer(b"".join(pdf["_pred"]), dtype=np.float64).reshape(len(pdf), -1)
    return preds, pdf["_y"].to_numpy(dtype=np.float64), pdf["_fold"].to_numpy(dtype=np.int64)


def _fixed_binary(rows: np.ndarray) -> pa.Array:
    """The bytes of each row of a matrix, as one column."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def _bin_batches(batches, layout, base_scores, keep):
    edges = layout.edges
    levels = [pa.array(known, pa.string()) for known in layout.levels]
    for batch in batches:
        bins = np.empty((batch.num_rows, layout.n_cols), dtype=np.int32)
        for i in range(layout.n_num):
            x = batch.column(f"_n{i}").to_numpy(zero_copy_only=False)
            b = np.searchsorted(edges[i], np.where(np.isnan(x), 0.0, x), side="right") - 1
            bins[:, i] = np.clip(b, 0, max(len(edges[i]) - 1, 0))
        for j, known in enumerate(levels):
            text = batch.column(f"_c{j}")
            place = pc.index_in(text, value_set=known.cast(text.type))
            bins[:, layout.n_num + j] = pc.fill_null(place, -1).to_numpy(zero_copy_only=False)   # -1 for levels that the layout lacks
        preds = np.tile(np.asarray(base_scores, dtype=np.float64), (batch.num_rows, 1))
        out = {**{k: batch.column(k) for k in keep}, "_bins": _fixed_binary(bins), "_y": batch.column("_y"),
               "_fold": batch.column("_fold"), "_pred": _fixed_binary(preds)}
        yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))


def fit_layout(df: DataFrame, numeric: dict, levels: dict[str, list[str]] | None = None,
               max_bins: int = DEFAULT_MAX_BINS) -> FeatureLayout:
    """Bin edges per numeric feature: its distinct values when it has at most
    ``max_bins`` of them (exact split search), else 0 and approximate quantiles of
    its other values.  Zero stands for "none of it" in many features, and would take
    all quantiles of one that most rows lack.
    One aggregate computes every sketch; only bounded results are collected."""
    names = list(numeric)
    cols = [numeric[n].alias(f"_n{i}") for i, n in enumerate(names)]
    base = df.select(*cols)
    qs = [i / (max_bins - 1) for i in range(max_bins - 1)]
    row = base.agg(*[F.percentile_approx(F.when(F.col(f"_n{i}") != 0, F.col(f"_n{i}")), qs, 10 * max_bins)
                     .alias(f"q{i}") for i in range(len(names))]).first()
    # a feature whose quantile sketch shows few distinct values may have few
    # values overall: count them exactly, and use them all as edges if so
    low = [i for i in range(len(names)) if len(set(row[f"q{i}"] or [])) < max_bins // 2]
    exact = {}
    if low:
        long = base.select(F.inline(F.array(*[F.struct(F.lit(i).alias("f"), F.col(f"_n{i}").alias("v"))
                                              for i in low])))
        distinct = long.groupBy("f", "v").agg(F.count("*").alias("_c")).cache()
        counts = distinct.groupBy("f").count().collect()
        small = [r["f"] for r in counts if r["count"] <= max_bins]
        if small:
            for r in distinct.where(F.col("f").isin(small)).collect():
                exact.setdefault(r["f"], []).append(r["v"])
        distinct.unpersist()
    edges = []
    for i in range(len(names)):
        if i in exact:
            e = np.unique(np.asarray(exact[i], dtype=np.float64))
        else:
            e = np.unique(np.asarray([0.0, *(row[f"q{i}"] or [])], dtype=np.float64))
        edges.append(e if len(e) else np.zeros(1))
    cats = list(levels or {})
    return FeatureLayout(names, edges, cats, [list(levels[c]) for c in cats])


def bin_rows(df: DataFrame, layout: FeatureLayout, numeric: dict, levels: dict, label,
             fold, keep: list[str], base_scores: list[float]) -> DataFrame:
    """Binned training rows: ``keep`` columns plus _bins, _y, _fold and one
    running prediction per model (all starting at their base score).

    ``numeric`` and ``levels`` have the expression of each feature's value or level.  The rows
    are dealt over the cores first if they come in fewer parts; others are not shuffled."""
    ship_package(df.sparkSession)
    sel = [F.col(k) for k in keep]
    sel += [numeric[n].cast("double").alias(f"_n{i}") for i, n in enumerate(layout.numeric)]
    sel += [levels[c].cast("string").alias(f"_c{j}") for j, c in enumerate(layout.categorical)]
    sel += [label.cast("double").alias("_y"), fold.cast("long").alias("_fold")]
    src = spread(df.select(*sel))
    out_fields = [src.schema[k] for k in keep] + [
        T.StructField("_bins", T.BinaryType()), T.StructField("_y", T.DoubleType()),
        T.StructField("_fold", T.LongType()), T.StructField("_pred", T.BinaryType())]
    return src.mapInArrow(lambda it: _bin_batches(it, layout, base_scores, keep), T.StructType(out_fields))


@dataclass
class FitResult:
    trees: list            # per model: list of node-record lists
    rows: DataFrame        # binned rows with final predictions, computed when they are read
    scores: dict           # (model, n_trees) -> RoundErrors


class BoostedTreesTrainer:
    """Trains several models in one pass over cached blocks of binned rows.

    ``models`` is a list of (held-out fold, params[, allowed columns]); rows
    whose _fold equals the held-out fold never contribute to that model's
    statistics, and a model only splits on its allowed columns (a boolean
    array over the layout's columns) when one is given."""

    def __init__(self, spark: SparkSession, layout: FeatureLayout, models: list[tuple[int, BoostParams]],
                 update_every: int = 10):
        self.spark = spark
        self.layout = layout
        self.models = models
        self.update_every = update_every
        self.timings = {"level": 0.0, "apply": 0.0}
        ship_package(spark)

    def _level(self, cur, trees, depth, frontier, pending):
        layout, models = self.layout, self.models
        hist = cur.mapInPandas(lambda it: _histograms(it, layout, models, trees, depth, frontier, pending), HIST_SCHEMA)
        # summed by key first, so that a block's group doesn't grow with the number of tasks
        hist = hist.groupBy("m", "blk", "key").agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
        res = hist.groupBy("m", "blk").applyInPandas(lambda pdf: _find_splits(pdf, layout, models), SPLIT_SCHEMA)
        return [r.asDict() for r in res.collect()]

    def _errors(self, blocks, trees: list, rounds: set) -> dict:
        layout, models = self.layout, self.models
        sums = blocks.mapInPandas(lambda it: _error_sums(it, layout, models, trees, rounds), "m int," + RoundErrors.SCHEMA)
        out: dict = {}
        for r in sums.groupBy("m", "round", "held_out").agg(*[F.sum(c).alias(c) for c in RoundErrors.COLUMNS[2:]]).collect():
            out.setdefault((r["m"], r["round"]), RoundErrors()).add(r)
        return out

    def fit(self, rows: DataFrame, eval_at: list[int] | None = None) -> FitResult:
        layout, models = self.layout, self.models
        n_models = len(models)
        max_trees = max(spec[1].n_trees for spec in models)
        blocks = rows.select("_bins", "_y", "_fold", "_pred").mapInPandas(lambda it: pack_rows(it, layout), BLOCK_SCHEMA)
        cur = blocks.cache()
        cur.count()
        records = [[] for _ in models]
        grown = [[] for _ in models]
        pending_trees = []
        for t in range(max_trees):
            active = [m for m in range(n_models) if t < models[m][1].n_trees]
            trees = {m: _empty_tree(models[m][1].max_depth) for m in active}
            recs = {m: {} for m in active}
            frontier = {m: [0] for m in active}
            pending = {}
            depth = 0
            while True:
                now = {m: fr for m, fr in frontier.items() if fr}
                if not now:
                    break
                t0 = time.time()
                results = self._level(cur, trees, depth, now, pending_trees)
                self.timings["level"] += time.time() - t0
                seen = set()
                nxt = {m: [] for m in active}
                for r in results:
                    m, node = int(r["m"]), int(r["node"])
                    p = models[m][1]
                    seen.add((m, node))
                    if r["key"] >= 0:
                        key = int(r["key"])
                        col = int(layout.segment[key])
                        thr = key - int(layout.offsets[col])
                        tr = trees[m]
                        tr["split"][node], tr["col"][node], tr["thr"][node] = True, col, thr
                        recs[m][node] = ("split", col, thr, float(r["gain"]), float(r["H"]))
                        for child, cg, ch in ((2 * node + 1, r["gl"], r["hl"]), (2 * node + 2, r["gr"], r["hr"])):
                            if depth + 1 >= p.max_depth:
                                v = float(leaf_value(np.float64(cg), np.float64(ch), p))
                                tr["leaf"][child] = v
                                recs[m][child] = ("leaf", v, float(ch))
                            else:
                                nxt[m].append(child)
                                pending[(m, child)] = (cg, ch)
                    else:
                        v = float(leaf_value(np.float64(r["G"]), np.float64(r["H"]), p))
                        trees[m]["leaf"][node] = v
                        recs[m][node] = ("leaf", v, float(r["H"]))
                for m, fr in now.items():
                    for node in fr:
                        if (m, node) not in seen:
                            cg, ch = pending.get((m, node), (0.0, 0.0))
                            v = float(leaf_value(np.float64(cg), np.float64(ch), models[m][1])) if ch else 0.0
                            trees[m]["leaf"][node] = v
                            recs[m][node] = ("leaf", v, float(ch))
                frontier = {m: sorted(v) for m, v in nxt.items()}
                depth += 1
            for m in active:
                records[m].append(recs[m])
                grown[m].append(trees[m])
            pending_trees += [(m, trees[m]) for m in active]
            if (t + 1) % self.update_every == 0 and t + 1 < max_trees:
                t0 = time.time()
                updated = cur.mapInPandas(lambda it, p=pending_trees: _update_blocks(it, layout, p), BLOCK_SCHEMA).cache()
                updated.count()
                cur.unpersist()
                cur = updated
                pending_trees = []
                self.timings["apply"] += time.time() - t0
        cur.unpersist()
        scores = self._errors(blocks, grown, set(eval_at)) if eval_at else {}
        every = [(m, tree) for m, some in enumerate(grown) for tree in some]
        return FitResult(records, rows.mapInPandas(lambda it: _predict_rows(it, layout, every), rows.schema), scores)

    def tree_model(self, result: FitResult, m: int, model_id: int = 0, prepared: bool = True) -> TreeModel:
        """The m-th model as a node table over the original columns: numeric
        splits send x < threshold to yes; level splits test text equality.

        Without ``prepared`` the table scores raw columns, as stored models do: a missing
        number, which counted as 0 in training, has a child of its own."""
        layout, p = self.layout, self.models[m][1]
        rows = []
        for t, recs in enumerate(result.trees[m]):
            for node in sorted(recs):
                rec = recs[node]
                if rec[0] == "split":
                    _, col, thr, gain, cover = rec
                    if col < layout.n_num:
                        e = layout.edges[col]
                        feature, level, threshold = layout.numeric[col], None, float(e[thr + 1])
                    else:
                        c = col - layout.n_num
                        feature, level, threshold = layout.categorical[c], layout.levels[c][thr], 0.5
                    missing = 2 * node + 1 if 0 < threshold else 2 * node + 2
                    rows.append((t, node, feature, level, threshold, 2 * node + 1, 2 * node + 2, missing,
                                 gain, cover, None))
                else:
                    _, v, cover = rec
                    rows.append((t, node, None, None, None, None, None, None, None, cover, v))
        nodes = pd.DataFrame(rows, columns=NODE_COLUMNS)
        return TreeModel(model_id=model_id, nodes=nodes, settings=p.settings(), prepared=prepared)


def prediction_of(model_index: int, n_models: int):
    """Column: the running prediction of one model, from binned rows."""

    def _take(col: pd.Series) -> pd.Series:
        arr = np.frombuffer(b"".join(col.tolist()), dtype=np.float64).reshape(len(col), n_models)
        return pd.Series(arr[:, model_index])

    ship_package(SparkSession.getActiveSession())
    return F.pandas_udf(_take, "double")(F.col("_pred"))
