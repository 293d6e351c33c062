"""Reference SQL (DuckDB dialect) for the statistics behind cross-validation."""

from pricewise.schema import CATEGORICAL, NUMERIC


def _hash(prefix: str) -> str:
    return f"('0x' || left(md5('{prefix}' || id), 15))::BIGINT"


def _filled(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return f"CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN 0 ELSE {x} END"


#: Fold by fold, from the rows outside it.
FOLD_PREPARED_FEATURES = f"""
WITH train AS (SELECT *, {_hash('42:fold:')} % 3 AS own FROM house_sales
  WHERE {_hash('42:')} % 10000 >= 2000 AND sale_price IS NOT NULL AND NOT isnan(sale_price)),
folds AS (SELECT CAST(range AS INTEGER) AS fold FROM range(3))
""" + " UNION ALL ".join(
    [f"SELECT fold, '{c}' AS column_name, count(own) AS n_fit, "
     f"count(DISTINCT CASE WHEN own IS NOT NULL THEN coalesce(CAST({c} AS VARCHAR), 'unknown') END) AS n_levels, "
     f"CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM folds LEFT JOIN train ON own <> fold GROUP BY fold"
     for c in CATEGORICAL]
    + [f"SELECT fold, '{c}', count(own), NULL, min(CASE WHEN own IS NOT NULL THEN {_filled(c)} END), "
       f"max(CASE WHEN own IS NOT NULL THEN {_filled(c)} END) FROM folds LEFT JOIN train ON own <> fold GROUP BY fold"
       for c in NUMERIC])
