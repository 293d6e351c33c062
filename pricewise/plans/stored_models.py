"""Jobs that score and explain stored boosted-tree models.

Every job reads the model registry and node tables, materialises the chosen
model (small, size-checked) and scores the house tables where they live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.functions.columns import is_test_row
from pricewise.operators.evaluation import regression_metrics as metrics_of
from pricewise.operators.joins import join_null_safe
from pricewise.operators.selection import group_medians
from pricewise.operators.trees import TreeModel, leaf_nodes_column, prediction_column
from pricewise.session import new_output_dir, read_table
from pricewise.sources.models import all_model_ids, load_model, model_from_tables, save_model, stored_model


def score_frame(spark: SparkSession, df: DataFrame, model: TreeModel, keep: list) -> DataFrame:
    return df.select(*keep, prediction_column(spark, model).alias("prediction"))


def predict_stored_model(spark: SparkSession, sf_dir: str, model_id: int | None = None) -> DataFrame:
    """Score every sale row with a stored model, next to its label."""
    model = stored_model(spark, sf_dir, model_id)
    sales = read_table(spark, sf_dir, "house_sales")
    return sales.select(
        "id", "recorded_at", F.col("sale_price").alias("label"),
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        prediction_column(spark, model).alias("prediction"),
    )


def labelled_pairs(spark: SparkSession, sf_dir: str, model_id: int | None = None,
                   extra: list | None = None) -> tuple[TreeModel, DataFrame]:
    """(y, p) pairs of a stored model over sale rows with a usable label."""
    model = stored_model(spark, sf_dir, model_id)
    sales = read_table(spark, sf_dir, "house_sales").where(
        F.col("sale_price").isNotNull() & ~F.isnan("sale_price"))
    pairs = sales.select(
        *(extra or []), F.col("sale_price").alias("y"),
        prediction_column(spark, model).alias("p"))
    return model, pairs


def regression_metrics(spark: SparkSession, sf_dir: str, model_id: int | None = None) -> DataFrame:
    """Explained variance, max / mean absolute, mean squared, rmse, median
    absolute error and r2 of a stored model over all labelled sales."""
    model, pairs = labelled_pairs(spark, sf_dir, model_id)
    m = metrics_of(pairs)
    return m.select(
        F.lit(model.model_id).cast("bigint").alias("model_id"), "n", "explained_variance", "max_error",
        "mean_absolute_error", "mean_squared_error", "rmse", "median_absolute_error", "r2")


def _split_pairs(spark, sf_dir, model_id=None):
    model, pairs = labelled_pairs(spark, sf_dir, model_id, extra=[
        F.when(is_test_row(F.col("id")), F.lit("test")).otherwise(F.lit("train")).alias("split")])
    return model, pairs


def split_metrics(spark: SparkSession, sf_dir: str, model_id: int | None = None) -> DataFrame:
    """Metrics and Pearson r of a stored model on each side of the hash split."""
    _, pairs = _split_pairs(spark, sf_dir, model_id)
    m = metrics_of(pairs, ["split"])
    return m.select("split", "n", "pearson_r", "explained_variance", "max_error", "mean_absolute_error",
                    "mean_squared_error", "median_absolute_error", "r2")


def pearson_label_prediction(spark: SparkSession, sf_dir: str, model_id: int | None = None) -> DataFrame:
    """The 2 x 2 Pearson matrix of label and prediction per split."""
    _, pairs = _split_pairs(spark, sf_dir, model_id)
    sy, sp = F.stddev_pop("y"), F.stddev_pop("p")
    agg = pairs.groupBy("split").agg(sy.alias("sy"), sp.alias("sp"), F.covar_pop("y", "p").alias("c"))
    off = F.when((F.col("sy") == 0) | (F.col("sp") == 0), F.lit(None).cast("double")).otherwise(
        F.col("c") / (F.col("sy") * F.col("sp")))
    diag_y = F.when(F.col("sy") == 0, F.lit(None).cast("double")).otherwise(F.lit(1.0))
    diag_p = F.when(F.col("sp") == 0, F.lit(None).cast("double")).otherwise(F.lit(1.0))
    def cell(a, b, r):
        return F.struct(F.lit(a).alias("row_var"), F.lit(b).alias("col_var"), r.alias("r"))

    cells = F.array(cell("label", "label", diag_y), cell("label", "prediction", off),
                    cell("prediction", "label", off), cell("prediction", "prediction", diag_p))
    return agg.select("split", F.inline(cells)).select("split", "row_var", "col_var", "r")


def metrics_by_neighborhood(spark: SparkSession, sf_dir: str, model_id: int | None = None) -> DataFrame:
    """Error metrics of a stored model per neighborhood (exact text, NULL a group).

    Sums combine map-side and the median uses skew-safe selection, so the hot
    neighborhood does not end up in one task."""
    _, pairs = labelled_pairs(spark, sf_dir, model_id, extra=["neighborhood"])
    m = metrics_of(pairs, ["neighborhood"])
    return m.select("neighborhood", "n", "mean_absolute_error", "rmse", "median_absolute_error", "r2", "bias")


def metrics_by_sale_month(spark: SparkSession, sf_dir: str, model_id: int | None = None) -> DataFrame:
    """Error of a stored model per month of sale, to watch drift."""
    _, pairs = labelled_pairs(spark, sf_dir, model_id, extra=["yr_sold", "mo_sold"])
    keys = ["yr_sold", "mo_sold"]
    m = metrics_of(pairs, keys, median=False).select(*keys, "n", "mean_absolute_error", "rmse", "bias")
    ratio = group_medians(
        pairs.where(F.col("y") > 0).select(*keys, (F.col("p") / F.col("y")).alias("ratio")),
        keys, "ratio", out="median_ratio")
    return join_null_safe(m, ratio, keys, "left")


def top_residuals(spark: SparkSession, sf_dir: str, model_id: int | None = None, k: int = 100) -> DataFrame:
    """The k sale rows a stored model prices worst (a top-k report)."""
    _, pairs = labelled_pairs(spark, sf_dir, model_id, extra=["id", "recorded_at", "neighborhood"])
    cand = pairs.dropDuplicates(["id", "recorded_at"]).select(
        "id", "recorded_at", "neighborhood", F.col("y").alias("label"), F.col("p").alias("prediction"),
        F.abs(F.col("y") - F.col("p")).alias("abs_error"))
    order = [F.desc("abs_error"), F.asc("id"), F.asc("recorded_at")]
    top = cand.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def score_listings(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price every listing row with the latest stored model; writes the table."""
    model = stored_model(spark, sf_dir)
    listings = read_table(spark, sf_dir, "house_listings")
    scored = listings.select("id", "listed_at", F.lit(model.model_id).cast("bigint").alias("model_id"),
                             prediction_column(spark, model).alias("prediction"))
    path = new_output_dir(spark, "listing_predictions", out_dir)
    scored.write.parquet(path)
    return spark.read.parquet(path)


def latest_listings(listings: DataFrame) -> DataFrame:
    """One row per listing id: the one with the greatest listed_at.  A
    max_by aggregate combines map-side, so a much-relisted id is no hotspot."""
    cols = [c for c in listings.columns if c != "id"]
    return listings.groupBy("id").agg(
        F.max_by(F.struct(*cols), F.col("listed_at")).alias("_r")).select("id", "_r.*")


def listing_estimates_by_neighborhood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted prices of current listings per neighborhood."""
    model = stored_model(spark, sf_dir)
    # scored before the shuffle, which then carries four columns instead of all
    scored = latest_listings(read_table(spark, sf_dir, "house_listings").select(
        "id", "listed_at", "neighborhood", prediction_column(spark, model).alias("p")))
    agg = scored.groupBy("neighborhood").agg(
        F.count("*").alias("n_listings"), F.avg("p").alias("mean_prediction"),
        F.min("p").alias("min_prediction"), F.max("p").alias("max_prediction"))
    med = group_medians(scored, ["neighborhood"], "p", out="median_prediction")
    return join_null_safe(agg, med, ["neighborhood"], "left").select(
        "neighborhood", "n_listings", "mean_prediction", "median_prediction", "min_prediction",
        "max_prediction")


def leaf_assignment(spark: SparkSession, sf_dir: str, model_id: int | None = None) -> DataFrame:
    """Leaf reached per sale row and tree of a stored model."""
    model = stored_model(spark, sf_dir, model_id)
    sales = read_table(spark, sf_dir, "house_sales")
    trees = sorted(int(t) for t in model.nodes["tree"].unique())
    leaves = model.nodes[model.nodes["leaf"].notna()][["tree", "node", "leaf"]]
    leaf_df = spark.createDataFrame(
        [(int(t), int(n), float(v)) for t, n, v in leaves.itertuples(index=False)],
        "tree int, leaf_node int, leaf_value double")
    pos_df = spark.createDataFrame(list(enumerate(trees)), "pos int, tree int")
    walked = sales.select("id", "recorded_at", F.posexplode(leaf_nodes_column(spark, model)).alias("pos", "leaf_node"))
    # both lookup tables are bounded by the model's size, never by the data
    return (walked.join(F.broadcast(pos_df), "pos").join(F.broadcast(leaf_df), ["tree", "leaf_node"])
            .select("id", "recorded_at", "tree", "leaf_node", "leaf_value"))


def stored_model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test-side errors of every stored model, ranked by r2 for serving."""
    registry = read_table(spark, sf_dir, "model_registry")
    nodes = read_table(spark, sf_dir, "tree_nodes")
    sales = read_table(spark, sf_dir, "house_sales").where(
        F.col("sale_price").isNotNull() & ~F.isnan("sale_price") & is_test_row(F.col("id")))
    models = [model_from_tables(registry, nodes, mid) for mid in all_model_ids(registry)]
    # one scan scores every model; rows then unpivot to (model_id, y, p)
    scored = sales.select(F.col("sale_price").alias("y"), *[
        prediction_column(spark, m).alias(f"p{m.model_id}") for m in models])
    long = scored.select("y", F.explode(F.array(*[
        F.struct(F.lit(m.model_id).cast("bigint").alias("model_id"), F.col(f"p{m.model_id}").alias("p"))
        for m in models])).alias("s")).select("s.model_id", "y", "s.p")
    m = metrics_of(long, ["model_id"], median=False)
    out = m.join(registry.select("model_id", "trained_at"), "model_id")
    w = Window.orderBy(F.desc("r2"), F.desc("trained_at"))
    return out.select("model_id", "trained_at", "n", "r2", "rmse", "mean_absolute_error",
                      F.row_number().over(w).alias("rank"))


def median_absolute_error_approx(spark: SparkSession, sf_dir: str, model_id: int | None = None,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median absolute error from a bounded quantile sketch."""
    model, pairs = labelled_pairs(spark, sf_dir, model_id)
    return pairs.agg(
        F.lit(model.model_id).cast("bigint").alias("model_id"), F.count("*").alias("n"),
        F.percentile_approx(F.abs(F.col("y") - F.col("p")), 0.5, accuracy).alias("approx_median"))


def model_save_reload(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the latest stored model to a folder, reload it, and score listings
    with both copies."""
    model = stored_model(spark, sf_dir)
    path = save_model(spark, model, new_output_dir(spark, "saved_model", out_dir))
    reloaded = load_model(spark, path)
    listings = read_table(spark, sf_dir, "house_listings")
    return listings.select("id", "listed_at",
                           prediction_column(spark, model).alias("prediction_before"),
                           prediction_column(spark, reloaded).alias("prediction_after"))
