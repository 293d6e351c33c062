"""Tree-ensemble models and vectorised scoring.

A model is a small node table (one row per tree node) plus its settings.  Rows
are scored where they live: the ensemble is compiled to flat arrays, shipped
once per executor as a broadcast variable (its size is checked), and a scalar
Arrow UDF walks all trees of a batch at once.  The UDF only receives the
model's input columns as doubles; text comparisons for level splits are done
JVM-side before the rows reach Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.functions.columns import finite_or_zero, level_text
from pricewise.session import ship_package

NODE_COLUMNS = ["tree", "node", "feature", "level", "threshold", "yes", "no", "missing", "gain", "cover", "leaf"]
SETTINGS = ["learning_rate", "max_depth", "n_trees", "reg_alpha", "reg_lambda", "base_score"]

# Largest model (in nodes) that is shipped to executors.
MAX_MODEL_NODES = 5_000_000


@dataclass
class TreeModel:
    """Additive tree ensemble: prediction = base_score + sum of reached leaves.

    ``prepared`` models were trained on prepared numerics (NULL, NaN and
    infinities as 0); stored models route NULL/NaN to the missing child.
    """

    model_id: int
    nodes: pd.DataFrame
    settings: dict = field(default_factory=dict)
    prepared: bool = False

    @property
    def base_score(self) -> float:
        return float(self.settings.get("base_score", 0.5))

    @property
    def n_trees(self) -> int:
        return int(self.nodes["tree"].max()) + 1 if len(self.nodes) else 0

    def inputs(self) -> list[tuple[str | None, str | None]]:
        """Distinct (feature, level) inputs, level None for numeric reads."""
        split = self.nodes[self.nodes["leaf"].isna()]
        out = set()
        for f, lv in split[["feature", "level"]].itertuples(index=False):
            out.add((_text(f), _text(lv)))
        return sorted(out, key=lambda t: (t[0] or "", t[0] is not None, t[1] is not None, t[1] or ""))

    def input_columns(self) -> list[Column]:
        cols = []
        for f, lv in self.inputs():
            if f is None:
                # a split without a column reads a missing value
                c = F.lit(None).cast("double") if lv is None else F.lit(0.0)
            elif lv is None:
                c = finite_or_zero(f) if self.prepared else F.col(f).try_cast("double")
            else:
                # a trained model has seen missing text as a level of its own
                text = level_text(f) if self.prepared else F.col(f).cast("string")
                c = F.coalesce((text == F.lit(lv)).cast("double"), F.lit(0.0))
            cols.append(c)
        return cols

    def compile(self) -> dict:
        """Flat arrays over all nodes of all trees, for vectorised routing.

        A node that is neither a usable split nor a leaf (no children, or a
        child id that does not exist) ends the walk and adds nothing."""
        nodes = self.nodes.sort_values(["tree", "node"]).drop_duplicates(["tree", "node"]).reset_index(drop=True)
        if len(nodes) > MAX_MODEL_NODES:
            raise ValueError(f"model has {len(nodes)} nodes, more than {MAX_MODEL_NODES}")
        index = {(int(t), int(n)): i for i, (t, n) in enumerate(zip(nodes["tree"], nodes["node"]))}
        inputs = {k: j for j, k in enumerate(self.inputs())}
        m = len(nodes)
        stop = m  # a terminal node worth 0
        col = np.full(m + 1, -1, dtype=np.int64)
        thr = np.zeros(m + 1)
        yes = np.arange(m + 1)
        no = np.arange(m + 1)
        miss = np.arange(m + 1)
        leaf = np.zeros(m + 1)

        def child(t, c):
            return stop if _missing(c) else index.get((int(t), int(c)), stop)

        for i, r in enumerate(nodes.itertuples(index=False)):
            if not _missing(r.leaf):
                leaf[i] = r.leaf
            elif _missing(r.yes) and _missing(r.no):
                leaf[i] = 0.0  # neither split nor leaf: the walk ends here
            else:
                col[i] = inputs[(_text(r.feature), _text(r.level))]
                thr[i] = np.nan if _missing(r.threshold) else r.threshold
                yes[i], no[i], miss[i] = child(r.tree, r.yes), child(r.tree, r.no), child(r.tree, r.missing)
        trees = sorted(nodes["tree"].unique())
        roots = np.array([index.get((int(t), 0), stop) for t in trees], dtype=np.int64)
        node_ids = np.concatenate([nodes["node"].to_numpy(dtype=np.int64), [-1]])
        depth = _depths(col, yes, no, miss, roots)
        return dict(col=col, thr=thr, yes=yes, no=no, miss=miss, leaf=leaf, roots=roots,
                    node_ids=node_ids, tree_ids=np.array(trees, dtype=np.int64), max_depth=depth,
                    base=self.base_score)


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and np.isnan(v))


def _text(v):
    return None if _missing(v) else str(v)


def _depths(col, yes, no, miss, roots) -> int:
    """Longest walk from any root (bounded by the node count, so cycles stop)."""
    best, frontier, seen = 0, set(int(r) for r in roots), 0
    while frontier and seen <= len(col):
        nxt = set()
        for i in frontier:
            if col[i] >= 0:
                nxt.update((int(yes[i]), int(no[i]), int(miss[i])))
        if not nxt:
            break
        best += 1
        seen += 1
        frontier = nxt
    return best


def route(X: np.ndarray, comp: dict) -> np.ndarray:
    """Global node index of the leaf reached, per row (axis 0) and tree (axis 1)."""
    n = X.shape[0]
    cur = np.tile(comp["roots"], (n, 1))
    rows = np.arange(n)[:, None]
    for _ in range(comp["max_depth"]):
        c = comp["col"][cur]
        split = c >= 0
        if not split.any():
            break
        v = X[rows, np.where(split, c, 0)] if X.shape[1] else np.zeros(cur.shape)
        with np.errstate(invalid="ignore"):
            nxt = np.where(np.isnan(v), comp["miss"][cur],
                           np.where(v < comp["thr"][cur], comp["yes"][cur], comp["no"][cur]))
        cur = np.where(split, nxt, cur)
    return cur


def _matrix(cols: tuple) -> np.ndarray:
    if not cols:
        return np.zeros((0, 0))
    return np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in cols])


def prediction_column(spark: SparkSession, model: TreeModel) -> Column:
    """A column holding the model's prediction for each row."""
    ship_package(spark)
    comp = model.compile()
    bc = spark.sparkContext.broadcast(comp)
    cols = model.input_columns()

    @F.pandas_udf(T.DoubleType())
    def _predict(*xs: pd.Series) -> pd.Series:
        c = bc.value
        X = _matrix(xs)
        leaves = route(X, c)
        return pd.Series(c["base"] + c["leaf"][leaves].sum(axis=1))

    if not cols:
        return F.lit(model.base_score + float(comp["leaf"][comp["roots"]].sum()))
    return _predict(*cols)


def leaf_nodes_column(spark: SparkSession, model: TreeModel) -> Column:
    """A column holding, per row, the node id of the leaf reached in each tree
    (array in ascending tree order)."""
    ship_package(spark)
    comp = model.compile()
    bc = spark.sparkContext.broadcast(comp)
    cols = model.input_columns()
    n_inputs = len(cols)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def _leaves(*xs: pd.Series) -> pd.Series:
        c = bc.value
        X = _matrix(xs) if n_inputs else np.zeros((len(xs[0]), 0))
        ids = c["node_ids"][route(X, c)].astype(np.int32)
        return pd.Series(list(ids))

    return _leaves(*(cols or [F.lit(0.0)]))


def with_prediction(spark: SparkSession, df: DataFrame, model: TreeModel, name: str = "prediction") -> DataFrame:
    return df.withColumn(name, prediction_column(spark, model))
