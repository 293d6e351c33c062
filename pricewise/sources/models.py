"""Loading stored tree models from the registry tables, and saving / reloading
models as folders of Parquet files."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators.trees import MAX_MODEL_NODES, NODE_COLUMNS, SETTINGS, TreeModel
from pricewise.session import read_table


def latest_model_id(registry: DataFrame) -> int:
    """The model with the greatest trained_at (ties to the greater id)."""
    row = registry.orderBy(F.desc("trained_at"), F.desc("model_id")).select("model_id").first()
    if row is None:
        raise ValueError("the model registry is empty")
    return int(row[0])


def _collect_nodes(nodes: DataFrame) -> pd.DataFrame:
    n = nodes.count()
    if n > MAX_MODEL_NODES:
        raise ValueError(f"model has {n} nodes, more than {MAX_MODEL_NODES}")
    rows = nodes.select(*NODE_COLUMNS).collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=NODE_COLUMNS)


def model_from_tables(registry: DataFrame, tree_nodes: DataFrame, model_id: int | None = None) -> TreeModel:
    """Materialise one stored model (its node table is small and size-checked)."""
    if model_id is None:
        model_id = latest_model_id(registry)
    reg = registry.where(F.col("model_id") == model_id).first()
    if reg is None:
        raise ValueError(f"no model {model_id} in the registry")
    settings = {k: reg[k] for k in SETTINGS}
    settings["trained_at"] = reg["trained_at"]
    nodes = _collect_nodes(tree_nodes.where(F.col("model_id") == model_id))
    return TreeModel(model_id=int(model_id), nodes=nodes, settings=settings)


def model_from_nodes(nodes: DataFrame, settings: dict, model_id: int = 0) -> TreeModel:
    """The model whose trees a node table holds."""
    return TreeModel(model_id=model_id, nodes=_collect_nodes(nodes), settings=settings)


def stored_model(spark: SparkSession, sf_dir: str, model_id: int | None = None) -> TreeModel:
    return model_from_tables(read_table(spark, sf_dir, "model_registry"),
                             read_table(spark, sf_dir, "tree_nodes"), model_id)


def all_model_ids(registry: DataFrame) -> list[int]:
    return [int(r[0]) for r in registry.select("model_id").orderBy("model_id").collect()]


def nodes_frame(spark: SparkSession, model: TreeModel) -> DataFrame:
    """The model's node table as a DataFrame (schema of the tree_nodes table)."""
    schema = ("model_id bigint, tree int, node int, feature string, level string, threshold double, "
              "yes int, no int, missing int, gain double, cover double, leaf double")
    ints = {"tree", "node", "yes", "no", "missing"}
    floats = {"threshold", "gain", "cover", "leaf"}

    def clean(name, v):
        if v is None or (isinstance(v, float) and pd.isna(v)):
            return None
        if name in ints:
            return int(v)
        if name in floats:
            return float(v)
        return str(v)

    recs = [(int(model.model_id),) + tuple(clean(c, v) for c, v in zip(NODE_COLUMNS, r))
            for r in model.nodes[NODE_COLUMNS].itertuples(index=False)]
    return spark.createDataFrame(recs, schema)


def save_model(spark: SparkSession, model: TreeModel, path: str) -> str:
    """Write the model to ``path``: ``nodes/`` (Parquet node table) and
    ``settings/`` (one JSON row with settings, id and preparation flag)."""
    nodes_frame(spark, model).write.mode("errorifexists").parquet(f"{path}/nodes")
    meta = {k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in model.settings.items()}
    doc = json.dumps({"model_id": model.model_id, "prepared": model.prepared, "settings": meta})
    spark.createDataFrame([(doc,)], "doc string").coalesce(1).write.mode("errorifexists").text(
        f"{path}/settings")
    return path


def load_model(spark: SparkSession, path: str) -> TreeModel:
    """Read a model written by ``save_model``."""
    doc = json.loads(spark.read.text(f"{path}/settings").first()[0])
    nodes = _collect_nodes(spark.read.parquet(f"{path}/nodes"))
    return TreeModel(model_id=int(doc["model_id"]), nodes=nodes, settings=doc["settings"],
                     prepared=bool(doc["prepared"]))
