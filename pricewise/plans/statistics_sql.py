"""Reference SQL (DuckDB dialect) for the column-statistics jobs."""

from pricewise.schema import CATEGORICAL, NUMERIC

_ZF = ("CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) "
       "THEN 0.0 ELSE CAST({c} AS DOUBLE) END")
_V = f"""UNPIVOT (SELECT {", ".join(f"{_ZF.format(c=c)} + 1 AS {c}" for c in NUMERIC)} FROM house_sales)
ON {", ".join(NUMERIC)} INTO NAME column_name VALUE v"""

BOX_COX_FIT = f"""
WITH v AS ({_V}),
g AS (SELECT i / 100.0 AS lam FROM range(-200, 201) t(i)),
s AS (SELECT column_name, sum(ln(v)) AS slv, count(*) AS n, min(v) = max(v) AS const FROM v GROUP BY column_name),
p AS (SELECT column_name, lam,
             var_pop(CASE WHEN lam = 0 THEN ln(v) ELSE (pow(v, lam) - 1) / lam END) AS var
      FROM v CROSS JOIN g GROUP BY column_name, lam),
ll AS (SELECT p.column_name, p.lam, (p.lam - 1) * s.slv - s.n / 2.0 * ln(p.var) AS ll
       FROM p JOIN s USING (column_name) WHERE p.var > 0 AND isfinite(p.var)),
best AS (SELECT column_name, lam, ll FROM ll
         QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY ll DESC, lam) = 1)
SELECT s.column_name, CASE WHEN s.const THEN 1.0 ELSE best.lam END AS lambda,
       CASE WHEN s.const THEN NULL ELSE best.ll END AS log_likelihood, s.n
FROM s LEFT JOIN best USING (column_name)
"""

BOX_COX_TRANSFORM = f"""
WITH fit AS ({BOX_COX_FIT}),
x AS (UNPIVOT (SELECT id, recorded_at, {", ".join(f"{_ZF.format(c=c)} + 1 AS {c}" for c in NUMERIC)}
               FROM house_sales) ON {", ".join(NUMERIC)} INTO NAME column_name VALUE v)
SELECT x.id, x.recorded_at, x.column_name, fit.lambda,
       CASE WHEN fit.lambda = 0 THEN ln(x.v) ELSE (pow(x.v, fit.lambda) - 1) / fit.lambda END AS value
FROM x JOIN fit USING (column_name)
"""

_FIN = "({x} IS NOT NULL AND NOT isnan(CAST({x} AS DOUBLE)) AND NOT isinf(CAST({x} AS DOUBLE)))"

FEATURE_LABEL_CORRELATION = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_pairs,
  CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) = 0 OR stddev_pop(sale_price) = 0 THEN NULL
       ELSE covar_pop(CAST({c} AS DOUBLE), sale_price)
            / (stddev_pop(CAST({c} AS DOUBLE)) * stddev_pop(sale_price)) END AS r
FROM house_sales WHERE {_FIN.format(x=c)} AND {_FIN.format(x='sale_price')}""" for c in NUMERIC)

NUMERIC_CORRELATION_MATRIX = f"""
WITH x AS (SELECT row_number() OVER () AS rid, {", ".join(
    f"CASE WHEN {_FIN.format(x=c)} THEN CAST({c} AS DOUBLE) END AS {c}" for c in NUMERIC)} FROM house_sales),
l AS (UNPIVOT x ON {", ".join(NUMERIC)} INTO NAME col VALUE v)
SELECT a.col AS col_a, b.col AS col_b, count(*) AS n_pairs,
       CASE WHEN stddev_pop(a.v) = 0 OR stddev_pop(b.v) = 0 THEN NULL
            WHEN a.col = b.col THEN 1.0
            ELSE covar_pop(a.v, b.v) / (stddev_pop(a.v) * stddev_pop(b.v)) END AS r
FROM l a JOIN l b USING (rid) GROUP BY a.col, b.col
"""

_LEVELS = ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'unknown') AS {c}" for c in CATEGORICAL)

UNSEEN_LEVEL_REPORT = f"""
WITH s AS (UNPIVOT (SELECT {_LEVELS} FROM house_sales) ON {", ".join(CATEGORICAL)}
           INTO NAME column_name VALUE level),
l AS (UNPIVOT (SELECT listed_at, {_LEVELS} FROM house_listings) ON {", ".join(CATEGORICAL)}
      INTO NAME column_name VALUE level)
SELECT column_name, level, count(*) AS n_listings, min(listed_at) AS first_listed
FROM l WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.column_name = l.column_name AND s.level = l.level)
GROUP BY column_name, level
"""


def _drift(c: str, numeric: bool) -> str:
    x = f"CAST({c} AS DOUBLE)" if numeric else f"coalesce(CAST({c} AS VARCHAR), 'unknown')"
    kept = f"{x} IS NOT NULL AND NOT isnan({x}) AND NOT isinf({x})" if numeric else "true"
    missing = f"avg(CAST({c} IS NULL OR isnan(CAST({c} AS DOUBLE)) AS INTEGER))" if numeric else f"avg(CAST({c} IS NULL AS INTEGER))"
    shares = (f"SELECT x, sum(s) / (SELECT count(*) FROM house_sales WHERE {kept}) "
              f"- sum(l) / (SELECT count(*) FROM house_listings WHERE {kept}) AS gap FROM ("
              f"SELECT {x} AS x, 1 AS s, 0 AS l FROM house_sales WHERE {kept} UNION ALL "
              f"SELECT {x}, 0, 1 FROM house_listings WHERE {kept}) GROUP BY x")
    distance = (f"SELECT max(abs(total)) FROM (SELECT sum(gap) OVER (ORDER BY x) AS total FROM ({shares}))" if numeric
                else f"SELECT sum(abs(gap)) / 2 FROM ({shares})")
    return (f"SELECT '{c}' AS column_name, '{'numeric' if numeric else 'categorical'}' AS role, "
            f"(SELECT {missing} FROM house_sales) AS missing_sales, "
            f"(SELECT {missing} FROM house_listings) AS missing_listings, ({distance}) AS distance")


#: Distance between the distributions of each feature in the sales and in the listings.
LISTING_DRIFT_REPORT = " UNION ALL ".join([*(_drift(c, False) for c in CATEGORICAL), *(_drift(c, True) for c in NUMERIC)])
