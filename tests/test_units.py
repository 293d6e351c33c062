"""Hand-worked cases for the formulas: metrics, penalised splits, Box-Cox,
min-max, one-hot vocabulary, non-finite values, names, sparse text."""

import pytest
from pyspark.sql import functions as F

from pricewise.functions.columns import MAX_DOUBLE, clamp_nonfinite, is_test_row, seeded_hash
from pricewise.operators.boosting import BoostedTreesTrainer, BoostParams, bin_rows, fit_layout
from pricewise.operators.encoding import clean_name, fit_min_max, fit_vocabulary, level_index, min_max_column
from pricewise.operators.trees import prediction_column
from pricewise.sources.svmlight import parse_svmlight


@pytest.mark.parametrize("alpha,gain,left,right", [(0.0, 37.866667, 0.566667, 1.166667),
                                                   (1.0, 32.466667, 0.533333, 1.133333)])
def test_one_penalised_split(spark, alpha, gain, left, right):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 10.0), (4.0, 11.0)], "x double, y double")
    layout = fit_layout(df, {"x": F.col("x")})
    rows = bin_rows(df, layout, {"x": F.col("x")}, {}, F.col("y"), F.lit(1), [], [0.5])
    params = BoostParams(learning_rate=0.1, max_depth=1, n_trees=1, reg_alpha=alpha, reg_lambda=1.0)
    trainer = BoostedTreesTrainer(spark, layout, [(-1, params)])
    result = trainer.fit(rows)
    recs = result.trees[0][0]
    kind, col, thr, g, cover = recs[0]
    assert kind == "split" and layout.edges[col][thr] == 2.0
    assert g == pytest.approx(gain, abs=1e-6)
    assert 0.5 + recs[1][1] == pytest.approx(left, abs=1e-6)
    assert 0.5 + recs[2][1] == pytest.approx(right, abs=1e-6)
    model = trainer.tree_model(result, 0)
    preds = sorted(r[0] for r in df.select(prediction_column(spark, model)).collect())
    assert preds == pytest.approx([left, left, right, right], abs=1e-6)


def test_min_max_zero_fill_and_later_values(spark):
    df = spark.createDataFrame([(None, 5.0), (2.0, 5.0), (8.0, 5.0)], "x double, k double")
    stats = fit_min_max(df, ["x", "k"])
    assert stats == {"x": (0.0, 8.0), "k": (5.0, 5.0)}
    out = df.select(min_max_column("x", *stats["x"]).alias("x"), min_max_column("k", *stats["k"]).alias("k"))
    assert sorted(r["x"] for r in out.collect()) == [0.0, 0.25, 1.0]
    assert {r["k"] for r in out.collect()} == {0.0}
    later = spark.createDataFrame([(16.0,)], "x double")
    assert later.select(min_max_column("x", *stats["x"])).first()[0] == 2.0


def test_one_hot_vocabulary(spark):
    df = spark.createDataFrame([("b", 20), ("a", 120), (None, 20)], "c string, code int")
    vocab = fit_vocabulary(df, ["c", "code"])
    assert [lv for lv, _ in vocab["c"]] == ["a", "b", "unknown"]
    assert [lv for lv, _ in vocab["code"]] == ["120", "20"]
    names = [f"{c}_{lv}" for c in ("c", "code") for lv, _ in vocab[c]]
    assert names == ["c_a", "c_b", "c_unknown", "code_120", "code_20"]
    unseen = spark.createDataFrame([("zzz",)], "c string")
    assert unseen.select(level_index("c", [lv for lv, _ in vocab["c"]])).first()[0] is None


def test_nonfinite_values(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (float("-inf"),), (2.5,)], "x double")
    assert [r[0] for r in df.select(clamp_nonfinite("x")).collect()] == [0.0, 0.0, MAX_DOUBLE, -MAX_DOUBLE, 2.5]


def test_clean_names():
    assert [clean_name(n) for n in ["a,b", "z_C (all)", "v[0]", "h_1.5", "1st"]] == \
        ["acommab", "z_C _all_", "v_0_", "h_1.5", "1st"]


def test_hash_split_known_value(spark):
    df = spark.createDataFrame([(0,)], "id bigint")
    assert df.select(seeded_hash(F.col("id"), "42:")).first()[0] == 761537681252206945


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "id")
    a = {r[0] for r in df.where(is_test_row(F.col("id"))).collect()}
    b = {r[0] for r in df.repartition(7).where(is_test_row(F.col("id"))).collect()}
    assert a == b and 0.17 < len(a) / 5000 < 0.23


def test_sparse_text_bad_lines(spark):
    # made-up malformed lines for the parser
    lines = ["1 0:1 # comment", "   ", "x 0:1", "2 1:1 0:1", "3 3:1", "4 0:abc", "5 -1:1", "# only a comment"]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)],
                               "svm_file string, line_no bigint, line string")
    got = {r["line_no"]: r["reason"] for r in parse_svmlight(df, width=3).collect()}
    assert got == {1: None, 3: "bad_label", 4: "indices_not_ascending", 5: "index_out_of_range",
                   6: "bad_pair", 7: "index_out_of_range"}
