"""Models that leave the library: as a node table, and saved for later pricing."""

import glob
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricewise.functions.columns import is_test_row
from pricewise.plans import training


def _rows(path):
    return pq.read_table(path).to_pylist()


def _walk(trees, house):
    """The nodes that a house passes in each tree, by the rules of the stored models."""
    for nodes in trees.values():
        at, passed = 0, []
        while True:
            node = nodes[at]
            passed.append(node)
            if node["leaf"] is not None:
                break
            x = house[node["feature"]]
            if node["level"] is not None:
                x = float(x is not None and str(x) == node["level"])
            at = node["missing"] if x is None or math.isnan(x) else node["yes"] if x < node["threshold"] else node["no"]
        yield passed


def _trees(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row["tree"], {})[row["node"]] = row
    return dict(sorted(trees.items()))


def test_published_trees_keep_the_laws_of_boosting(spark, small, scratch):
    nodes = training.publish_trained_trees(spark, small, scratch, n_trees=8)
    trees = _trees([r.asDict() for r in nodes.collect()])
    sales = spark.read.parquet(f"{small}/house_sales.parquet").where("sale_price is not null and not isnan(sale_price)")
    train = [r.asDict() for r in sales.where(~is_test_row(F.col("id"))).collect()]
    sums, counts = {}, {}
    for house in train:
        gradient = 0.5 - house["sale_price"]
        for passed in _walk(trees, house):
            for node in passed:
                key = node["tree"], node["node"]
                sums[key], counts[key] = sums.get(key, 0.0) + gradient, counts.get(key, 0) + 1
            gradient += passed[-1]["leaf"]
    score = {key: total**2 / (counts[key] + 1) for key, total in sums.items()}
    for tree, members in trees.items():
        for at, node in members.items():
            key = tree, at
            assert node["cover"] == counts[key]
            if node["leaf"] is not None:
                assert node["leaf"] == pytest.approx(-0.3 * sums[key] / (counts[key] + 1), rel=1e-6)
            else:
                gain = score[tree, node["yes"]] + score[tree, node["no"]] - score[key]
                assert node["gain"] > 0 and node["gain"] == pytest.approx(gain, rel=1e-5)
    assert _rows(glob.glob(f"{scratch}/published_trees/*/test_errors")[0])[0]["r2"] >= 0.7


def test_exported_nodes_give_the_written_predictions(spark, small, scratch):
    training.train_evaluate_export(spark, small, scratch)
    folder = glob.glob(f"{scratch}/train_evaluate_export/*")[0]
    trees = _trees(_rows(f"{folder}/tree_nodes"))
    houses = {}
    for row in spark.read.parquet(f"{small}/house_sales.parquet").where(is_test_row(F.col("id"))).collect():
        price = 0.5 + sum(passed[-1]["leaf"] for passed in _walk(trees, row.asDict()))
        houses.setdefault((row.id, row.sale_price), []).append(price)
    written = _rows(f"{folder}/test_predictions")
    assert written
    for row in written:
        assert any(row["prediction"] == pytest.approx(p, rel=1e-9) for p in houses[row["id"], row["label"]])


def test_listings_are_priced_by_the_saved_model(spark, small, scratch):
    rows = training.train_and_price_listings(spark, small, scratch, n_trees=50).collect()
    listings = spark.read.parquet(f"{small}/house_listings.parquet")
    priced = [r for r in rows if r.source == "listing"]
    assert len(priced) == listings.count() and all(r.label is None and math.isfinite(r.prediction) for r in priced)
    tested = [r for r in rows if r.source == "test"]
    mean = sum(r.label for r in tested) / len(tested)
    assert 1 - sum((r.label - r.prediction) ** 2 for r in tested) / sum((r.label - mean) ** 2 for r in tested) >= 0.7
    assert abs(sum(r.prediction for r in priced) / len(priced) / mean - 1) < 0.25
