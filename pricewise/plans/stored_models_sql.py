"""Reference SQL (DuckDB dialect) stating what the stored-model jobs return.

Each constant is a complete query over the input tables registered as views
under their own names.  Tests run it in DuckDB and compare with the Spark job.
The shared part walks every tree with a recursive CTE, one edge per step.
"""

from pricewise.schema import CATEGORICAL, NUMERIC

# columns a numeric split may read, and columns a level split may read
_READ_AS_NUMBER = NUMERIC + ["year_built", "year_remod_add", "garage_yr_blt", "ms_sub_class", "yr_sold"]
_NUM = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _READ_AS_NUMBER)
_TXT = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in CATEGORICAL)
_NUM_COLS = ", ".join(_READ_AS_NUMBER)
_TXT_COLS = ", ".join(CATEGORICAL)


def scoring_ctes(rows: str, model_filter: str) -> str:
    """CTEs ``r`` (rows with a row id), ``m`` (chosen models) and ``pred``
    (rid, model_id, prediction) for rows of ``rows`` and models of ``model_filter``."""
    return f"""
r AS (SELECT row_number() OVER () AS rid, * FROM {rows}),
m AS ({model_filter}),
nd AS (SELECT t.* FROM tree_nodes t JOIN m USING (model_id)),
fnum AS (UNPIVOT (SELECT rid, {_NUM} FROM r) ON {_NUM_COLS} INTO NAME feature VALUE num),
ftxt AS (UNPIVOT (SELECT rid, {_TXT} FROM r) ON {_TXT_COLS} INTO NAME feature VALUE txt),
walk(rid, model_id, tree, node) AS (
  SELECT r.rid, t.model_id, t.tree, 0 FROM r CROSS JOIN (SELECT DISTINCT model_id, tree FROM nd) t
  UNION ALL
  SELECT w.rid, w.model_id, w.tree,
    CASE WHEN n.level IS NOT NULL THEN
           CASE WHEN (CASE WHEN ft.txt = n.level THEN 1.0 ELSE 0.0 END) < n.threshold THEN n.yes ELSE n.no END
         WHEN fn.num IS NULL OR isnan(fn.num) THEN n.missing
         WHEN fn.num < n.threshold THEN n.yes ELSE n.no END
  FROM walk w
  JOIN nd n ON n.model_id = w.model_id AND n.tree = w.tree AND n.node = w.node AND n.leaf IS NULL
  LEFT JOIN fnum fn ON fn.rid = w.rid AND fn.feature = n.feature
  LEFT JOIN ftxt ft ON ft.rid = w.rid AND ft.feature = n.feature
),
pred AS (
  SELECT w.rid, w.model_id, any_value(m.base_score) + sum(n.leaf) AS prediction
  FROM walk w JOIN nd n ON n.model_id = w.model_id AND n.tree = w.tree AND n.node = w.node AND n.leaf IS NOT NULL
  JOIN m ON m.model_id = w.model_id
  GROUP BY w.rid, w.model_id
)"""


LATEST_MODEL = "SELECT model_id, base_score FROM model_registry ORDER BY trained_at DESC, model_id DESC LIMIT 1"
ALL_MODELS = "SELECT model_id, base_score FROM model_registry"

PREDICT_STORED_MODEL = "WITH RECURSIVE " + scoring_ctes("house_sales", LATEST_MODEL) + """
SELECT r.id, r.recorded_at, r.sale_price AS label, pred.model_id, pred.prediction
FROM r JOIN pred USING (rid)
"""

_PAIRS = """, pairs AS (
  SELECT r.*, pred.model_id, r.sale_price AS y, pred.prediction AS p,
         CASE WHEN ((('0x' || substr(md5('42:' || r.id), 1, 15))::BIGINT) % 10000) < 2000
              THEN 'test' ELSE 'train' END AS split
  FROM r JOIN pred USING (rid) WHERE r.sale_price IS NOT NULL AND NOT isnan(r.sale_price))"""


def _metric_select(keys: str) -> str:
    return f"""
  count(*) AS n,
  CASE WHEN var_pop(y) = 0 THEN (CASE WHEN var_pop(y - p) = 0 THEN 1.0 ELSE 0.0 END)
       ELSE 1 - var_pop(y - p) / var_pop(y) END AS explained_variance,
  max(abs(y - p)) AS max_error, avg(abs(y - p)) AS mean_absolute_error,
  avg((y - p) * (y - p)) AS mean_squared_error, sqrt(avg((y - p) * (y - p))) AS rmse,
  median(abs(y - p)) AS median_absolute_error,
  CASE WHEN var_pop(y) = 0 THEN (CASE WHEN avg((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END)
       ELSE 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
  avg(p - y) AS bias,
  CASE WHEN stddev_pop(y) = 0 OR stddev_pop(p) = 0 THEN NULL
       ELSE covar_pop(y, p) / (stddev_pop(y) * stddev_pop(p)) END AS pearson_r"""


REGRESSION_METRICS = "WITH RECURSIVE " + scoring_ctes("house_sales", LATEST_MODEL) + _PAIRS + f"""
SELECT any_value(model_id) AS model_id, {_metric_select('')}
FROM pairs
"""
REGRESSION_METRICS = f"""SELECT model_id, n, explained_variance, max_error, mean_absolute_error,
  mean_squared_error, rmse, median_absolute_error, r2 FROM ({REGRESSION_METRICS})"""

SPLIT_METRICS = "WITH RECURSIVE " + scoring_ctes("house_sales", LATEST_MODEL) + _PAIRS + f"""
, agg AS (SELECT split, {_metric_select('split')} FROM pairs GROUP BY split)
SELECT split, n, pearson_r, explained_variance, max_error, mean_absolute_error, mean_squared_error,
       median_absolute_error, r2 FROM agg
"""

METRICS_BY_NEIGHBORHOOD = "WITH RECURSIVE " + scoring_ctes("house_sales", LATEST_MODEL) + _PAIRS + f"""
, agg AS (SELECT neighborhood, {_metric_select('neighborhood')} FROM pairs GROUP BY neighborhood)
SELECT neighborhood, n, mean_absolute_error, rmse, median_absolute_error, r2, bias FROM agg
"""

METRICS_BY_SALE_MONTH = "WITH RECURSIVE " + scoring_ctes("house_sales", LATEST_MODEL) + _PAIRS + """
SELECT yr_sold, mo_sold, count(*) AS n, avg(abs(y - p)) AS mean_absolute_error,
       sqrt(avg((y - p) * (y - p))) AS rmse, avg(p - y) AS bias,
       median(p / y) FILTER (WHERE y > 0) AS median_ratio
FROM pairs GROUP BY yr_sold, mo_sold
"""

PEARSON_LABEL_PREDICTION = "WITH RECURSIVE " + scoring_ctes("house_sales", LATEST_MODEL) + _PAIRS + """
, agg AS (SELECT split, stddev_pop(y) AS sy, stddev_pop(p) AS sp, covar_pop(y, p) AS c FROM pairs GROUP BY split)
SELECT split, 'label' AS row_var, 'label' AS col_var, CASE WHEN sy = 0 THEN NULL ELSE 1.0 END AS r FROM agg
UNION ALL SELECT split, 'label', 'prediction', CASE WHEN sy = 0 OR sp = 0 THEN NULL ELSE c / (sy * sp) END FROM agg
UNION ALL SELECT split, 'prediction', 'label', CASE WHEN sy = 0 OR sp = 0 THEN NULL ELSE c / (sy * sp) END FROM agg
UNION ALL SELECT split, 'prediction', 'prediction', CASE WHEN sp = 0 THEN NULL ELSE 1.0 END FROM agg
"""

TOP_RESIDUALS = "WITH RECURSIVE " + scoring_ctes("house_sales", LATEST_MODEL) + _PAIRS + """
, cand AS (SELECT DISTINCT ON (id, recorded_at) id, recorded_at, neighborhood, y AS label, p AS prediction,
                  abs(y - p) AS abs_error FROM pairs ORDER BY id, recorded_at)
SELECT CAST(row_number() OVER (ORDER BY abs_error DESC, id, recorded_at) AS INTEGER) AS rank, *
FROM cand ORDER BY abs_error DESC, id, recorded_at LIMIT 100
"""

SCORE_LISTINGS = "WITH RECURSIVE " + scoring_ctes("house_listings", LATEST_MODEL) + """
SELECT r.id, r.listed_at, pred.model_id, pred.prediction FROM r JOIN pred USING (rid)
"""

LISTING_ESTIMATES_BY_NEIGHBORHOOD = "WITH RECURSIVE " + scoring_ctes(
    "(SELECT * FROM house_listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY listed_at DESC) = 1)",
    LATEST_MODEL) + """
SELECT r.neighborhood, count(*) AS n_listings, avg(prediction) AS mean_prediction,
       median(prediction) AS median_prediction, min(prediction) AS min_prediction,
       max(prediction) AS max_prediction
FROM r JOIN pred USING (rid) GROUP BY r.neighborhood
"""

LEAF_ASSIGNMENT = "WITH RECURSIVE " + scoring_ctes("house_sales", LATEST_MODEL) + """
SELECT r.id, r.recorded_at, w.tree, w.node AS leaf_node, n.leaf AS leaf_value
FROM walk w JOIN nd n ON n.model_id = w.model_id AND n.tree = w.tree AND n.node = w.node AND n.leaf IS NOT NULL
JOIN r USING (rid)
"""

STORED_MODEL_COMPARISON = "WITH RECURSIVE " + scoring_ctes("house_sales", ALL_MODELS) + _PAIRS + """
, agg AS (
  SELECT model_id, count(*) AS n,
    CASE WHEN var_pop(y) = 0 THEN (CASE WHEN avg((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END)
         ELSE 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
    sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mean_absolute_error
  FROM pairs WHERE split = 'test' GROUP BY model_id)
SELECT a.model_id, g.trained_at, a.n, a.r2, a.rmse, a.mean_absolute_error,
       CAST(row_number() OVER (ORDER BY a.r2 DESC, g.trained_at DESC) AS INTEGER) AS rank
FROM agg a JOIN model_registry g USING (model_id)
"""

MODEL_SAVE_RELOAD = "WITH RECURSIVE " + scoring_ctes("house_listings", LATEST_MODEL) + """
SELECT r.id, r.listed_at, pred.prediction AS prediction_before, pred.prediction AS prediction_after
FROM r JOIN pred USING (rid)
"""

STREAM_ERROR_MONITOR = "WITH RECURSIVE " + scoring_ctes("house_sales", LATEST_MODEL) + _PAIRS + """
SELECT yr_sold, mo_sold, count(*) AS n, avg(abs(y - p)) AS mean_absolute_error,
       sqrt(avg((y - p) * (y - p))) AS rmse, avg(p - y) AS bias
FROM pairs GROUP BY yr_sold, mo_sold
"""


#: The errors of each model without their ranking, as a stream keeps them.
MODEL_ERRORS = f"SELECT model_id, trained_at, n, r2, rmse, mean_absolute_error FROM ({STORED_MODEL_COMPARISON})"
