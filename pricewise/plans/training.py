"""Training jobs: boosted regression trees on the prepared sales design,
grid search with cross-validation, refits and evaluation.

Preparation follows the design matrix: numerics zero-filled (min-max scaling
is monotone, so trees split the same rows either way; thresholds are kept in
the column's own units), categoricals one-hot by a vocabulary fitted on the
training rows (a level unseen there sets no indicator).
"""

from __future__ import annotations

import itertools
import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import schema as S
from pricewise.functions.columns import finite_or_zero, fold_of, is_finite, is_test_row, level_text, zero_filled
from pricewise.functions.metrics import error_aggregates, finish_metrics
from pricewise.operators.boosting import (BoostedTreesTrainer, BoostParams, RoundErrors, bin_rows, fit_layout,
                                          prediction_of)
from pricewise.operators.encoding import fit_min_max, fit_vocabulary
from pricewise.operators.evaluation import regression_metrics as metrics_of
from pricewise.operators.model_search import SearchFit, SearchRows, fit_rounds
from pricewise.operators.trees import prediction_column
from pricewise.plans.explain import importance_types
from pricewise.plans.ingest import latest_per_id
from pricewise.session import new_output_dir, read_table, side_by_side
from pricewise.sources.models import load_model, model_from_nodes, nodes_frame, save_model, stored_model

ROW = ["id", "recorded_at"]


def labelled_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "house_sales").where(
        F.col("sale_price").isNotNull() & ~F.isnan("sale_price"))


def numeric_inputs(raw: bool = False) -> dict:
    """Numeric features as training sees them: missing and infinite values as 0.  Models that
    score ``raw`` columns tell an infinite value from 0, so it keeps its side there."""
    return {c: (zero_filled if raw else finite_or_zero)(c) for c in S.NUMERIC}


def house_layout(train: DataFrame, numeric: dict | None = None, raw: bool = False):
    """Bins and levels of the training rows.  Missing text is a level, but not for models that
    score ``raw`` columns, where no level matches it."""
    vocab = fit_vocabulary(train, missing=None if raw else S.UNKNOWN_LEVEL)
    levels = {c: [lv for lv, _ in vocab[c]] for c in S.CATEGORICAL}
    layout = fit_layout(train, numeric or numeric_inputs(raw), levels)
    return layout, levels


def house_rows(df: DataFrame, layout, fold, base_scores: list[float], numeric: dict | None = None,
               keep=ROW, raw: bool = False) -> DataFrame:
    missing = None if raw else S.UNKNOWN_LEVEL
    return bin_rows(df, layout, numeric or numeric_inputs(raw),
                    {c: level_text(c, missing) for c in S.CATEGORICAL},
                    F.col("sale_price"), fold, list(keep), base_scores)


def _save_preparation(spark, path: str, levels: dict, stats: dict) -> None:
    doc = json.dumps({"levels": levels, "min_max": stats, "numeric": S.NUMERIC, "categorical": S.CATEGORICAL})
    spark.createDataFrame([(doc,)], "doc string").coalesce(1).write.text(f"{path}/preparation")


def _fit_split_model(spark, sf_dir, params: BoostParams, numeric: dict | None = None, raw: bool = False,
                     sales: DataFrame | None = None):
    """Fit on the training side of the hash split; held-out fold 0 = test rows."""
    sales = sales or labelled_sales(spark, sf_dir)
    test = is_test_row(F.col("id"))
    train = sales.where(~test)
    layout, levels = house_layout(train, numeric, raw)
    rows = house_rows(sales, layout, F.when(test, 0).otherwise(1), [params.base_score], numeric,
                      keep=ROW + ["sale_price"], raw=raw)
    trainer = BoostedTreesTrainer(spark, layout, [(0, params)])
    result = trainer.fit(rows)
    return sales, train, layout, levels, trainer, result


def gbt_fit(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boosted trees (depth 3, rate 0.1, 100 rounds) on the training split;
    every labelled row scored, with its side of the split.  The model is saved
    with its feature preparation."""
    params = BoostParams(learning_rate=0.1, max_depth=3, n_trees=100)
    _, train, _, levels, trainer, result = _fit_split_model(spark, sf_dir, params)
    model = trainer.tree_model(result, 0)
    path = new_output_dir(spark, "gbt_model", out_dir)
    save_model(spark, model, path)
    _save_preparation(spark, path, levels, fit_min_max(train))
    out = result.rows.select(*ROW, (F.col("_fold") == 0).alias("is_test"), F.col("_y").alias("label"),
                             prediction_of(0, 1).alias("prediction"))
    final = new_output_dir(spark, "gbt_predictions", out_dir)
    out.write.parquet(final)
    result.rows.unpersist()
    return spark.read.parquet(final)


def regularized_boost_fit(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Penalised boosted trees (rate 0.1, depth 3, 100 trees, L1 1, L2 1,
    base 0.5) with binned split search, fitted on the training split; every
    labelled row scored."""
    params = BoostParams(learning_rate=0.1, max_depth=3, n_trees=100, reg_alpha=1.0, reg_lambda=1.0)
    _, _, _, _, trainer, result = _fit_split_model(spark, sf_dir, params)
    path = new_output_dir(spark, "regularized_boost_model", out_dir)
    save_model(spark, trainer.tree_model(result, 0), path)
    out = result.rows.select(*ROW, (F.col("_fold") == 0).alias("is_test"), F.col("_y").alias("label"),
                             prediction_of(0, 1).alias("prediction"))
    final = new_output_dir(spark, "regularized_boost_predictions", out_dir)
    out.write.parquet(final)
    result.rows.unpersist()
    return spark.read.parquet(final)


# The four low-cardinality features of the small, exactly checkable fits.
SMALL_FEATURES = ["overall_qual", "garage_cars", "fireplaces", "full_bath"]


def _small_rows(spark, sf_dir, base: float):
    sales = read_table(spark, sf_dir, "house_sales").where(
        ~is_test_row(F.col("id")) & F.col("sale_price").isNotNull() & ~F.isnan("sale_price")
        & (F.col("sale_price") > 0)).withColumn("sale_price", F.col("sale_price") / 1000)
    numeric = {c: finite_or_zero(c) for c in SMALL_FEATURES}
    layout = fit_layout(sales, numeric, max_bins=1024)
    rows = bin_rows(sales, layout, numeric, {}, F.col("sale_price"), F.lit(1), [], [base])
    return layout, rows


def _small_tree_rows(layout, recs: dict, round_no: int) -> list:
    out = []
    for node in sorted(recs):
        rec = recs[node]
        if rec[0] == "split":
            _, col, thr, gain, cover = rec
            out.append((round_no, node + 1, layout.numeric[col], float(layout.edges[col][thr]), gain,
                        int(round(cover)), None))
        else:
            _, v, cover = rec
            out.append((round_no, node + 1, None, None, None, int(round(cover)), v))
    return out


def regularized_boost_two_rounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two rounds of depth-2 penalised trees (rate 0.3, L1 1, L2 1, base 0.5)
    on four low-cardinality features, with exact split search (every distinct
    value is a candidate threshold; left holds x <= threshold)."""
    layout, rows = _small_rows(spark, sf_dir, 0.5)
    params = BoostParams(learning_rate=0.3, max_depth=2, n_trees=2, reg_alpha=1.0, reg_lambda=1.0)
    trainer = BoostedTreesTrainer(spark, layout, [(-1, params)])
    result = trainer.fit(rows)
    result.rows.unpersist()
    out = []
    for r, recs in enumerate(result.trees[0], start=1):
        out += _small_tree_rows(layout, recs, r)
    return spark.createDataFrame(out, "round int, node int, feature string, threshold double, gain double, "
                                      "n bigint, leaf double")


def regularized_stump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The single best penalised split (rate 1, L1 0, L2 1, base 0.5) of the
    sale price in thousands over four low-cardinality features."""
    layout, rows = _small_rows(spark, sf_dir, 0.5)
    params = BoostParams(learning_rate=1.0, max_depth=1, n_trees=1, reg_alpha=0.0, reg_lambda=1.0)
    trainer = BoostedTreesTrainer(spark, layout, [(-1, params)])
    result = trainer.fit(rows)
    result.rows.unpersist()
    recs = result.trees[0][0]
    schema = ("feature string, threshold double, gain double, n_left bigint, n_right bigint, "
              "left_leaf double, right_leaf double")
    if recs.get(0, ("leaf",))[0] != "split":
        return spark.createDataFrame([], schema)
    _, col, thr, gain, _ = recs[0]
    left, right = recs[1], recs[2]
    return spark.createDataFrame([(layout.numeric[col], float(layout.edges[col][thr]), gain,
                                   int(round(left[2])), int(round(right[2])), left[1], right[1])], schema)


def train_on_svmlight(spark: SparkSession, sf_dir: str, width: int = 320) -> DataFrame:
    """Boosted trees (depth 5, rate 0.3, 20 rounds, L2 1, base 0.5) trained on
    parsed sparse lines; held-out lines (by a seeded hash of file and line
    number) are scored."""
    from pricewise.functions.columns import seeded_hash
    from pricewise.sources.svmlight import dense_features, parse_svmlight

    good = parse_svmlight(read_table(spark, sf_dir, "svm_lines"), width).where(F.col("reason").isNull())
    test = (seeded_hash(F.concat(F.col("svm_file"), F.lit(":"), F.col("line_no").cast("string")), "42:")
            % 10000) < 2000
    dense = dense_features(F.col("indices"), F.col("values"), width)
    numeric = {f"x{i}": c for i, c in enumerate(dense)}
    params = BoostParams(learning_rate=0.3, max_depth=5, n_trees=20, reg_alpha=0.0, reg_lambda=1.0)
    layout = fit_layout(good.where(~test), numeric)
    rows = bin_rows(good, layout, numeric, {}, F.col("label"), F.when(test, 0).otherwise(1),
                    ["svm_file", "line_no"], [params.base_score])
    trainer = BoostedTreesTrainer(spark, layout, [(0, params)])
    result = trainer.fit(rows)
    out = result.rows.where(F.col("_fold") == 0).select(
        "svm_file", "line_no", F.col("_y").alias("label"), prediction_of(0, 1).alias("prediction"))
    path = new_output_dir(spark, "svmlight_predictions")
    out.write.parquet(path)
    result.rows.unpersist()
    return spark.read.parquet(path)


def _write_importances(spark, model, path: str) -> None:
    nodes = nodes_frame(spark, model)
    imp = importance_types(nodes)
    imp.drop("source").write.parquet(f"{path}/importance_by_type")
    from pricewise.plans.explain import feature_importances, source_importances
    feature_importances(nodes).write.parquet(f"{path}/importance")
    source_importances(nodes).write.parquet(f"{path}/importance_by_source")


def train_evaluate_export(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train (depth 5, rate 0.3, 20 rounds, L2 1, L1 0, base 0.5) on the
    training split, score the test split and report six error metrics.

    Writes test predictions, importances of all five types, the model as a
    node table that scores raw columns (see ``publish_trained_trees``), the saved model (reloaded and checked to score identically),
    and train / test rows as zero-based sparse text."""
    from pricewise.plans.preparation import DesignMatrix, svmlight_line

    params = BoostParams(learning_rate=0.3, max_depth=5, n_trees=20, reg_alpha=0.0, reg_lambda=1.0)
    sales, train, layout, levels, trainer, result = _fit_split_model(spark, sf_dir, params, raw=True)
    model = trainer.tree_model(result, 0, prepared=False)
    base = new_output_dir(spark, "train_evaluate_export", out_dir)
    preds = result.rows.where(F.col("_fold") == 0).select(
        "id", F.col("_y").alias("label"), prediction_of(0, 1).alias("prediction"))
    preds.write.parquet(f"{base}/test_predictions")
    result.rows.unpersist()
    _write_importances(spark, model, base)
    nodes_frame(spark, model).write.parquet(f"{base}/tree_nodes")
    save_model(spark, model, f"{base}/model")
    reloaded = load_model(spark, f"{base}/model")
    test_rows = sales.where(is_test_row(F.col("id")))
    check = test_rows.select(prediction_column(spark, model).alias("a"),
                             prediction_column(spark, reloaded).alias("b")).where(
        ~(F.col("a") == F.col("b"))).limit(1).count()
    if check:
        raise RuntimeError("the reloaded model scores differently")
    dm = DesignMatrix.fit(train)
    for side, cond in (("train", ~is_test_row(F.col("id"))), ("test", is_test_row(F.col("id")))):
        sales.where(cond).select(svmlight_line(F.col("sale_price"), dm.slots()).alias("value")).write.text(
            f"{base}/svmlight_{side}")
    written = spark.read.parquet(f"{base}/test_predictions")
    m = metrics_of(written.select(F.col("label").alias("y"), F.col("prediction").alias("p")))
    return m.select("n", "explained_variance", "max_error", "mean_absolute_error", "mean_squared_error",
                    "median_absolute_error", "r2")


def publish_trained_trees(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                          n_trees: int = 20) -> DataFrame:
    """Train the price model and write its trees in the form of the stored models, one row a
    node, so that any tool can price houses from the table alone.

    Trees ask for raw columns: a missing number goes to the ``missing`` child, and missing
    text equals no level.  The test rows are priced from the written table, and their errors
    are written next to it."""
    params = BoostParams(learning_rate=0.3, max_depth=5, n_trees=n_trees)
    sales = read_table(spark, sf_dir, "house_sales").where(is_finite("sale_price"))
    *_, trainer, result = _fit_split_model(spark, sf_dir, params, raw=True, sales=sales)
    result.rows.unpersist()
    base = new_output_dir(spark, "published_trees", out_dir)
    nodes_frame(spark, trainer.tree_model(result, 0, prepared=False)).drop("model_id").write.parquet(f"{base}/nodes")
    nodes = spark.read.parquet(f"{base}/nodes")
    model = model_from_nodes(nodes, {"base_score": params.base_score})
    tested = sales.where(is_test_row(F.col("id"))).select(
        F.col("sale_price").alias("y"), prediction_column(spark, model).alias("p"))
    metrics_of(tested, median=False).write.parquet(f"{base}/test_errors")
    return nodes


def train_and_price_listings(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                             n_trees: int = 100) -> DataFrame:
    """Train the price model on the current sales, save it, and price all listings and the
    test sales with the model as it is read again.

    The saved model says that its inputs are prepared: missing text is the level ``unknown``,
    and missing or infinite numbers are 0.  Levels that training did not see match nothing."""
    base = new_output_dir(spark, "listing_prices", out_dir)
    latest_per_id(read_table(spark, sf_dir, "house_sales")).where(is_finite("sale_price")).write.parquet(f"{base}/sales")
    sales = spark.read.parquet(f"{base}/sales")
    params = BoostParams(learning_rate=0.1, max_depth=3, n_trees=n_trees, reg_alpha=1.0, reg_lambda=1.0)
    *_, trainer, result = _fit_split_model(spark, sf_dir, params, sales=sales)
    result.rows.unpersist()
    save_model(spark, trainer.tree_model(result, 0), f"{base}/model")
    price = prediction_column(spark, load_model(spark, f"{base}/model")).alias("prediction")

    def priced(houses: DataFrame, source: str, seen_at: str, label: Column) -> DataFrame:
        return houses.select(F.lit(source).alias("source"), "id", F.col(seen_at).alias("seen_at"), label.alias("label"), price)

    listings = priced(read_table(spark, sf_dir, "house_listings"), "listing", "listed_at", F.lit(None).cast("double"))
    listings.write.parquet(f"{base}/prices")
    tested = priced(sales.where(is_test_row(F.col("id"))), "test", "recorded_at", F.col("sale_price"))
    return spark.read.parquet(f"{base}/prices").unionByName(tested)


def refit_saved_settings(spark: SparkSession, sf_dir: str, model_id: int | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Refit a stored model's settings on all labelled sales and score them."""
    stored = stored_model(spark, sf_dir, model_id)
    st = stored.settings
    params = BoostParams(learning_rate=float(st["learning_rate"]), max_depth=int(st["max_depth"]),
                         n_trees=int(st["n_trees"]), reg_alpha=float(st["reg_alpha"]),
                         reg_lambda=float(st["reg_lambda"]), base_score=float(st["base_score"]))
    sales = labelled_sales(spark, sf_dir)
    layout, levels = house_layout(sales)
    rows = house_rows(sales, layout, F.lit(1), [params.base_score])
    trainer = BoostedTreesTrainer(spark, layout, [(-1, params)])
    result = trainer.fit(rows)
    path = new_output_dir(spark, "refit_model", out_dir)
    save_model(spark, trainer.tree_model(result, 0, model_id=stored.model_id), path)
    out = result.rows.select(*ROW, F.col("_y").alias("label"), prediction_of(0, 1).alias("prediction"))
    final = new_output_dir(spark, "refit_predictions", out_dir)
    out.write.parquet(final)
    result.rows.unpersist()
    return spark.read.parquet(final)


def model_with_box_cox_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The gbt_fit model trained twice in one pass over the rows: once on
    min-max scaled numerics, once on Box-Cox transformed numerics (lambda per
    column fitted on training rows); test errors of both."""
    from pricewise.operators.power import fit_grid
    from pricewise.plans.statistics import BOX_COX_GRID, box_cox_columns, shifted_numerics

    sales = labelled_sales(spark, sf_dir)
    test = is_test_row(F.col("id"))
    train = sales.where(~test)
    stats = fit_min_max(train)
    from pricewise.operators.encoding import min_max_column
    scaled = {f"mm_{c}": min_max_column(c, *stats[c]) for c in S.NUMERIC}
    lambdas = {r["column_name"]: r["lambda"] for r in fit_grid(train, shifted_numerics(), BOX_COX_GRID)}
    boxcox = {f"bc_{c}": v for c, v in box_cox_columns(lambdas).items()}
    numeric = {**scaled, **boxcox}
    layout, levels = house_layout(train, numeric)
    n_num, n_cat = len(scaled), len(S.CATEGORICAL)
    use_mm = np.array([True] * n_num + [False] * n_num + [True] * n_cat)
    use_bc = np.array([False] * n_num + [True] * n_num + [True] * n_cat)
    params = BoostParams(learning_rate=0.1, max_depth=3, n_trees=100)
    rows = house_rows(sales, layout, F.when(test, 0).otherwise(1), [0.5, 0.5], numeric)
    trainer = BoostedTreesTrainer(spark, layout, [(0, params, use_mm), (0, params, use_bc)])
    result = trainer.fit(rows)
    pairs = result.rows.where(F.col("_fold") == 0).select(
        F.col("_y").alias("y"), prediction_of(0, 2).alias("p_minmax"), prediction_of(1, 2).alias("p_boxcox"))
    long = pairs.select("y", F.explode(F.array(
        F.struct(F.lit("minmax").alias("preparation"), F.col("p_minmax").alias("p")),
        F.struct(F.lit("boxcox").alias("preparation"), F.col("p_boxcox").alias("p")))).alias("s")).select(
        "s.preparation", "y", "s.p")
    out = finish_metrics(long.groupBy("preparation").agg(*error_aggregates("y", "p"))).select(
        "preparation", F.col("n").alias("n_test"), "r2", "rmse")
    res = out.collect()
    result.rows.unpersist()
    return spark.createDataFrame(res, "preparation string, n_test bigint, r2 double, rmse double")


# Tuning grid: every combination, in this order, is one candidate.
GRID = dict(learning_rate=[0.5, 0.1], max_depth=[3, 5, 7, 10], n_estimators=[50, 75, 100],
            reg_alpha=[0.1, 0.5, 1.0], reg_lambda=[0.1, 0.5, 1.0])


def param_grid(grid: dict | None = None) -> list[dict]:
    """Candidates numbered from 0 in the grid's nested order."""
    grid = grid or GRID
    keys = list(grid)
    return [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]


def fold_tables(train: DataFrame, folds: int = 3) -> list[SearchRows]:
    """For each fold, the binned training rows with the preparation fitted outside it."""
    fold = fold_of(F.col("id"), k=folds)

    def table(k: int) -> SearchRows:
        layout, levels = house_layout(train.where(fold != k))
        return SearchRows(house_rows(train, layout, fold, [0.5], keep=[]), layout)

    return side_by_side(table, range(folds))


def _cv_scores(spark: SparkSession, sf_dir: str, folds: int = 3, grid: dict | None = None):
    """Fold scores of every candidate, with the feature preparation fitted on the
    training rows of each fold.  Candidates that differ only in their number of
    trees share one fit: trees are added one at a time, so the model with fewer
    trees is a prefix, scored on its way."""
    cands = param_grid(grid)
    tables = fold_tables(labelled_sales(spark, sf_dir).where(~is_test_row(F.col("id"))), folds)
    rounds = sorted({c["n_estimators"] for c in cands})
    params = [BoostParams(learning_rate=c["learning_rate"], max_depth=c["max_depth"], n_trees=rounds[-1],
                          reg_alpha=c["reg_alpha"], reg_lambda=c["reg_lambda"]) for c in cands]
    fits = [SearchFit(k, k, p) for p in dict.fromkeys(params) for k in range(folds)]
    errors = dict(zip(fits, fit_rounds(spark, tables, fits, rounds)))
    out = []
    for i, (c, p) in enumerate(zip(cands, params)):
        for k in range(folds):
            found = errors[SearchFit(k, k, p)].get(c["n_estimators"], RoundErrors())
            out.append((i, k, float(c["learning_rate"]), int(c["max_depth"]), int(c["n_estimators"]),
                        float(c["reg_alpha"]), float(c["reg_lambda"]), found.n, found.r2))
    return out


FOLD_SCORE_SCHEMA = ("candidate int, fold int, learning_rate double, max_depth int, n_estimators int, "
                     "reg_alpha double, reg_lambda double, n_validation bigint, r2 double")


def grid_search_cv(spark: SparkSession, sf_dir: str, out_dir: str | None = None, grid: dict | None = None) -> DataFrame:
    """R2 of each candidate (216 without a grid of one's own) on each of three
    validation folds of the training rows.  Written as the fold-score table."""
    scores = spark.createDataFrame(_cv_scores(spark, sf_dir, grid=grid), FOLD_SCORE_SCHEMA)
    path = new_output_dir(spark, "fold_scores", out_dir)
    scores.write.parquet(path)
    return spark.read.parquet(path)


# A grid for a quick look: learning rate against depth.
SMALL_GRID = dict(learning_rate=[0.3, 0.1], max_depth=[2, 4], n_estimators=[10, 20], reg_alpha=[0.1], reg_lambda=[1.0])


def rate_and_depth_search(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cross-validated R2 of eight candidates: two learning rates, two depths and
    two numbers of trees, on three folds."""
    return grid_search_cv(spark, sf_dir, out_dir, SMALL_GRID)


def _best(fold_scores: DataFrame):
    mean = fold_scores.groupBy("candidate", "learning_rate", "max_depth", "n_estimators", "reg_alpha",
                               "reg_lambda").agg(F.avg("r2").alias("cv_r2"))
    return mean.orderBy(F.desc("cv_r2"), F.asc("candidate")).first()


def _refit_best(spark, sf_dir, best, out_dir, tag):
    params = BoostParams(learning_rate=best["learning_rate"], max_depth=best["max_depth"],
                         n_trees=best["n_estimators"], reg_alpha=best["reg_alpha"], reg_lambda=best["reg_lambda"])
    sales, train, layout, levels, trainer, result = _fit_split_model(spark, sf_dir, params)
    model = trainer.tree_model(result, 0)
    base = new_output_dir(spark, tag, out_dir)
    save_model(spark, model, f"{base}/model")
    _write_importances(spark, model, base)
    preds = result.rows.select(*ROW, (F.col("_fold") == 0).alias("is_test"), F.col("_y").alias("y"),
                               prediction_of(0, 1).alias("p"))
    preds.write.parquet(f"{base}/predictions")
    result.rows.unpersist()
    return spark.read.parquet(f"{base}/predictions"), base


def best_candidate_refit(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                         grid: dict | None = None) -> DataFrame:
    """The candidate with the best mean cross-validated R2 (ties to the smaller
    number), refitted on all training rows and scored on the test rows."""
    fold_scores = grid_search_cv(spark, sf_dir, out_dir, grid)
    best = _best(fold_scores)
    preds, _ = _refit_best(spark, sf_dir, best, out_dir, "best_candidate")
    m = metrics_of(preds.where("is_test"), median=False).first()
    return spark.createDataFrame(
        [(best["candidate"], best["learning_rate"], best["max_depth"], best["n_estimators"], best["reg_alpha"],
          best["reg_lambda"], float(best["cv_r2"]), m["r2"], m["rmse"])],
        "candidate int, learning_rate double, max_depth int, n_estimators int, reg_alpha double, "
        "reg_lambda double, cv_r2 double, test_r2 double, test_rmse double")


def tune_boosted_model(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                       grid: dict | None = None) -> DataFrame:
    """Grid search by 3-fold CV, refit of the best on all training rows, and
    train / test correlation and R2 of the refitted model."""
    fold_scores = grid_search_cv(spark, sf_dir, out_dir, grid)
    best = _best(fold_scores)
    preds, _ = _refit_best(spark, sf_dir, best, out_dir, "tuned_model")
    split = F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train"))
    m = metrics_of(preds.withColumn("split", split), ["split"], median=False)
    return m.select("split", F.lit(float(best["learning_rate"])).alias("learning_rate"),
                    F.lit(int(best["max_depth"])).alias("max_depth"),
                    F.lit(int(best["n_estimators"])).alias("n_estimators"),
                    F.lit(float(best["reg_alpha"])).alias("reg_alpha"),
                    F.lit(float(best["reg_lambda"])).alias("reg_lambda"),
                    F.lit(float(best["cv_r2"])).alias("cv_r2"), "n", "pearson_r", "r2")
