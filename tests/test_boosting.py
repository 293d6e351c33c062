"""The distributed booster against a small NumPy brute-force booster, and
properties of fitting and scoring."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricewise.functions.columns import finite_or_zero, is_test_row
from pricewise.operators.boosting import FeatureLayout, bin_rows, fit_layout
from pricewise.operators.trees import TreeModel
from pricewise.plans import training
from pricewise.session import read_table


def _soft(g, a):
    return np.sign(g) * max(abs(g) - a, 0.0)


def _brute_force(X, y, rounds, depth, rate, alpha, lam, base):
    """Exact greedy boosting: every distinct value is a threshold (x <= t left)."""
    p = np.full(len(y), base)
    out = []
    for r in range(1, rounds + 1):
        g = p - y
        leaves = np.zeros(len(y))

        def grow(idx, node, d):
            G, H = g[idx].sum(), len(idx)
            parent = _soft(G, alpha) ** 2 / (H + lam)
            best = None
            if d < depth:
                for f in range(X.shape[1]):
                    for t in np.unique(X[idx, f])[:-1]:
                        left = idx[X[idx, f] <= t]
                        right = idx[X[idx, f] > t]
                        gl, gr = g[left].sum(), g[right].sum()
                        gain = (_soft(gl, alpha) ** 2 / (len(left) + lam)
                                + _soft(gr, alpha) ** 2 / (len(right) + lam) - parent)
                        if gain > 0 and (best is None or gain > best[0] * (1 + 1e-9)):
                            best = (gain, f, t, left, right)
            if best is None:
                v = -rate * _soft(G, alpha) / (H + lam)
                leaves[idx] = v
                out.append((r, node, None, None, None, H, v))
            else:
                gain, f, t, left, right = best
                out.append((r, node, f, t, gain, H, None))
                grow(left, 2 * node, d + 1)
                grow(right, 2 * node + 1, d + 1)

        grow(np.arange(len(y)), 1, 0)
        p = p + leaves
    return out


def test_two_rounds_match_brute_force(spark, small):
    got = {(r["round"], r["node"]): r for r in training.regularized_boost_two_rounds(spark, small).collect()}
    sales = read_table(spark, small, "house_sales").where(
        ~is_test_row(F.col("id")) & F.col("sale_price").isNotNull() & ~F.isnan("sale_price")
        & (F.col("sale_price") > 0))
    pdf = sales.select(*[finite_or_zero(c).alias(c) for c in training.SMALL_FEATURES],
                       (F.col("sale_price") / 1000).alias("y")).toPandas()
    X, y = pdf[training.SMALL_FEATURES].to_numpy(), pdf["y"].to_numpy()
    want = _brute_force(X, y, rounds=2, depth=2, rate=0.3, alpha=1.0, lam=1.0, base=0.5)
    assert len(want) == len(got)
    for r, node, f, t, gain, n, leaf in want:
        row = got[(r, node)]
        assert row["n"] == n
        if f is None:
            assert row["feature"] is None and row["leaf"] == pytest.approx(leaf, rel=1e-9)
        else:
            assert row["feature"] == training.SMALL_FEATURES[f] and row["threshold"] == t
            assert row["gain"] == pytest.approx(gain, rel=1e-9)


def test_stump_is_first_split_of_brute_force(spark, small):
    row = training.regularized_stump(spark, small).first()
    sales = read_table(spark, small, "house_sales").where(
        ~is_test_row(F.col("id")) & F.col("sale_price").isNotNull() & ~F.isnan("sale_price")
        & (F.col("sale_price") > 0))
    pdf = sales.select(*[finite_or_zero(c).alias(c) for c in training.SMALL_FEATURES],
                       (F.col("sale_price") / 1000).alias("y")).toPandas()
    want = _brute_force(pdf[training.SMALL_FEATURES].to_numpy(), pdf["y"].to_numpy(), 1, 1, 1.0, 0.0, 1.0, 0.5)
    root = want[0]
    assert row["feature"] == training.SMALL_FEATURES[root[2]] and row["threshold"] == root[3]
    assert row["gain"] == pytest.approx(root[4], rel=1e-9)
    assert row["n_left"] + row["n_right"] == root[5]


def test_train_evaluate_export_quality(spark, small):
    m = training.train_evaluate_export(spark, small).first()
    assert m["n"] > 0 and m["r2"] >= 0.7
    assert m["mean_absolute_error"] ** 2 <= m["mean_squared_error"] <= m["max_error"] ** 2
    assert 0 <= m["median_absolute_error"] <= m["max_error"]


def test_edges_of_a_feature_that_most_rows_lack(spark):
    """99.5% zeros and over 64 other values: the feature must stay usable."""
    rows = [(float(k % 20000 // 200) if k % 200 == 0 else 0.0,) for k in range(40000)]
    df = spark.createDataFrame([(v * 7,) for (v,) in rows], "x double")
    layout = fit_layout(df, {"x": F.col("x")})
    assert len(layout.edges[0]) > 30 and layout.edges[0][0] == 0.0 and layout.edges[0][1] > 0


def test_trained_model_scores_missing_text_as_its_level(spark):
    nodes = pd.DataFrame([
        (0, 0, "fence", "unknown", 1.0, 1, 2, 1, 1.0, 2.0, None),
        (0, 1, None, None, None, None, None, None, None, 1.0, 5.0),
        (0, 2, None, None, None, None, None, None, None, 1.0, 9.0),
    ], columns=["tree", "node", "feature", "level", "threshold", "yes", "no", "missing", "gain", "cover", "leaf"])
    df = spark.createDataFrame([("wood",), (None,)], "fence string")
    for prepared, want in ((True, [0.0, 1.0]), (False, [0.0, 0.0])):
        model = TreeModel(0, nodes, {"base_score": 0.0}, prepared)
        assert [r[0] for r in df.select(*model.input_columns()).collect()] == want


def test_rows_split_already_are_binned_without_a_shuffle(spark):
    given = [(None, None, 1.0), (float("nan"), "a", 2.0), (1.5, "b", 3.0), (9.0, "new", None)] * 4
    houses = spark.createDataFrame(spark.sparkContext.parallelize(given, 8), "size double, kind string, price double")
    layout = FeatureLayout(["size"], [np.array([0.0, 1.0, 2.0])], ["kind"], [["a", "b"]])
    rows = bin_rows(houses, layout, {"size": F.col("size")}, {"kind": F.col("kind")}, F.col("price"), F.lit(1), ["price"], [0.5, 2.0])
    assert "Exchange" not in rows._jdf.queryExecution().toString()
    found = {r.price: (np.frombuffer(r._bins, np.int32).tolist(), np.frombuffer(r._pred).tolist()) for r in rows.collect()}
    assert found == {1.0: ([0, -1], [0.5, 2.0]), 2.0: ([0, 0], [0.5, 2.0]), 3.0: ([1, 1], [0.5, 2.0]), None: ([2, -1], [0.5, 2.0])}
