"""Reference SQL (DuckDB dialect) for the profiling and preparation jobs.

Each constant is a complete query over the input tables registered as views
under their own names; tests compare it with the Spark job's rows.
"""

from pricewise.schema import CATEGORICAL, DOUBLE_FEATURES, NUMERIC, SALES_DOUBLES, SALES_LAYOUT


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in SALES_DOUBLES else f"({c} IS NULL)"


MISSING_PROFILE = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {_missing(c)}) AS n_missing, "
    f"count(*) FILTER (WHERE {_missing(c)}) > 0 AS has_missing FROM house_sales"
    for i, c in enumerate(SALES_LAYOUT)) + ")"

_LEVELS = ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'unknown') AS {c}" for c in CATEGORICAL)
_LEVEL_COLS = ", ".join(CATEGORICAL)

CATEGORICAL_LEVELS_LONG = f"""
UNPIVOT (SELECT id, recorded_at, {_LEVELS} FROM house_sales)
ON {_LEVEL_COLS} INTO NAME column_name VALUE level
"""

LEVEL_FREQUENCY = f"""
WITH l AS ({CATEGORICAL_LEVELS_LONG}),
c AS (SELECT column_name, level, count(*) AS n FROM l GROUP BY ALL)
SELECT column_name, level, n, n / (SELECT count(*) FROM house_sales) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) AS INTEGER) AS rank
FROM c
"""

_FIN = "CASE WHEN {x} IS NOT NULL AND NOT isnan({x}) AND NOT isinf({x}) THEN {x} END"
NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CAST({c} AS DOUBLE))) AS n_nan,
  count(*) FILTER (WHERE isinf(CAST({c} AS DOUBLE))) AS n_inf,
  count({_FIN.format(x=f'CAST({c} AS DOUBLE)')}) AS n_finite,
  count(*) FILTER (WHERE {_FIN.format(x=f'CAST({c} AS DOUBLE)')} = 0) AS n_zero,
  min({_FIN.format(x=f'CAST({c} AS DOUBLE)')}) AS min, max({_FIN.format(x=f'CAST({c} AS DOUBLE)')}) AS max,
  avg({_FIN.format(x=f'CAST({c} AS DOUBLE)')}) AS mean,
  stddev_pop({_FIN.format(x=f'CAST({c} AS DOUBLE)')}) AS stddev FROM house_sales"""
    for c in NUMERIC + ["yr_sold", "sale_price"])

_NONFINITE = " OR ".join(f"coalesce(isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)), false)"
                         for c in NUMERIC)
SALES_VALIDATION_REPORT = f"""
SELECT id, recorded_at, 'label_missing' AS rule FROM house_sales WHERE sale_price IS NULL OR isnan(sale_price)
UNION ALL SELECT id, recorded_at, 'label_not_positive' FROM house_sales WHERE sale_price <= 0
UNION ALL SELECT id, recorded_at, 'remodel_before_build' FROM house_sales WHERE year_remod_add < year_built
UNION ALL SELECT id, recorded_at, 'built_after_sale' FROM house_sales WHERE year_built > yr_sold
UNION ALL SELECT id, recorded_at, 'garage_year_future' FROM house_sales WHERE garage_yr_blt > yr_sold + 1
UNION ALL SELECT id, recorded_at, 'nonfinite_numeric' FROM house_sales WHERE {_NONFINITE}
"""

DUPLICATE_RECORD_REPORT = """
SELECT id, count(*) AS n_rows, count(DISTINCT recorded_at) AS n_versions,
       count(DISTINCT sale_price) AS n_prices, min(recorded_at) AS first_recorded,
       max(recorded_at) AS last_recorded,
       arg_max_null(sale_price, recorded_at) - arg_min_null(sale_price, recorded_at) AS price_change
FROM house_sales GROUP BY id HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT = """
WITH d AS (
  SELECT yr_sold, mo_sold,
         epoch_us(recorded_at) / 1e6
           - epoch_us(make_timestamp(yr_sold, mo_sold, 1, 0, 0, 0) + INTERVAL 1 MONTH) / 1e6 AS delay
  FROM house_sales WHERE yr_sold IS NOT NULL AND mo_sold IS NOT NULL)
SELECT yr_sold, mo_sold, count(*) AS n_rows, count(*) FILTER (WHERE delay > 90 * 86400) AS n_late,
       CAST(greatest(floor(max(delay) / 86400), 0) AS INTEGER) AS max_delay_days
FROM d GROUP BY yr_sold, mo_sold
"""

_NUM_COLS = ", ".join(NUMERIC)
NUMERIC_VALUES_FILLED = f"""
UNPIVOT (SELECT id, recorded_at, {", ".join(
    f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS {c}"
    for c in NUMERIC)} FROM house_sales) ON {_NUM_COLS} INTO NAME column_name VALUE value
"""

REPLACE_NONFINITE = f"""
UNPIVOT (SELECT id, recorded_at, {", ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 WHEN {c} = 'inf'::DOUBLE THEN 1.7976931348623157e308 "
    f"WHEN {c} = '-inf'::DOUBLE THEN -1.7976931348623157e308 ELSE {c} END AS {c}"
    for c in DOUBLE_FEATURES)} FROM house_sales) ON {", ".join(DOUBLE_FEATURES)}
INTO NAME column_name VALUE value
"""

_HASH = "(('0x' || substr(md5('{p}' || id), 1, 15))::BIGINT)"
TRAIN_TEST_SPLIT = f"""
SELECT id, recorded_at, {_HASH.format(p='42:')} AS h, {_HASH.format(p='42:')} % 10000 < 2000 AS is_test
FROM house_sales
"""

KFOLD_ASSIGN = f"""
SELECT id, recorded_at, CAST({_HASH.format(p='42:fold:')} % 3 AS INTEGER) AS fold
FROM house_sales WHERE NOT ({_HASH.format(p='42:')} % 10000 < 2000)
"""

# zero fill of a numeric: NULL, NaN and infinities become 0
_ZF = ("CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) "
       "THEN 0.0 ELSE CAST({c} AS DOUBLE) END")
_ZERO_FILLED = ", ".join(f"{_ZF.format(c=c)} AS {c}" for c in NUMERIC)


def _min_max(train_filter: str, extra: str) -> str:
    return f"""
WITH x AS (UNPIVOT (SELECT id, recorded_at, {_HASH.format(p='42:')} % 10000 < 2000 AS is_test, {_ZERO_FILLED}
                    FROM house_sales) ON {_NUM_COLS} INTO NAME column_name VALUE x),
s AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM x WHERE {train_filter} GROUP BY column_name)
SELECT id, recorded_at, {extra} column_name,
       CASE WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS value, lo AS min, hi AS max
FROM x JOIN s USING (column_name)
"""


MIN_MAX_SCALE = _min_max("true", "")
MIN_MAX_FIT_TRAIN_APPLY_ALL = _min_max("NOT is_test", "is_test,")

_ORDER = "(VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(CATEGORICAL)) + ") AS o(column_name, ord)"
_NUM_SLOTS = "(VALUES " + ", ".join(f"({i}, '{c}')" for i, c in enumerate(NUMERIC)) + ") AS q(slot, source)"

SLOT_TABLE = f"""
WITH l AS ({CATEGORICAL_LEVELS_LONG}),
c AS (SELECT column_name, level, count(*) AS n FROM l GROUP BY ALL),
cat AS (SELECT CAST({len(NUMERIC) - 1} + row_number() OVER (ORDER BY o.ord, c.level) AS INTEGER) AS slot,
               c.column_name AS source, c.level, c.column_name || '_' || c.level AS feature, c.n
        FROM c JOIN {_ORDER} USING (column_name)),
alls AS (
  SELECT CAST(slot AS INTEGER) AS slot, source, CAST(NULL AS VARCHAR) AS level, source AS feature,
         (SELECT count(*) FROM house_sales) AS n FROM {_NUM_SLOTS}
  UNION ALL SELECT slot, source, level, feature, n FROM cat)
SELECT slot, source, level, feature,
       replace(replace(replace(replace(replace(feature, ',', 'comma'), '(', '_'), ')', '_'), '[', '_'), ']', '_')
         AS clean_name, n
FROM alls
"""

ONE_HOT_INDICATORS = f"""
WITH l AS (UNPIVOT (SELECT id, recorded_at, {_HASH.format(p='42:')} % 10000 < 2000 AS is_test, {_LEVELS}
                    FROM house_sales) ON {_LEVEL_COLS} INTO NAME column_name VALUE level),
v AS (SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER)
             AS level_index FROM (SELECT DISTINCT column_name, level FROM l WHERE NOT is_test))
SELECT l.id, l.recorded_at, l.column_name, l.level, v.level_index FROM l JOIN v USING (column_name, level)
"""


def _design(label: str, keys: str, extra_filter: str = "true") -> str:
    return f"""
WITH base AS (SELECT row_number() OVER () AS rid, * FROM house_sales WHERE {extra_filter}),
num AS (UNPIVOT (SELECT rid, {_ZERO_FILLED} FROM base) ON {_NUM_COLS} INTO NAME column_name VALUE x),
s AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM num GROUP BY column_name),
nums AS (SELECT rid, q.slot, CASE WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS value
         FROM num JOIN s USING (column_name) JOIN {_NUM_SLOTS.replace('source', 'column_name')} USING (column_name)),
l AS (UNPIVOT (SELECT rid, {_LEVELS} FROM base) ON {_LEVEL_COLS} INTO NAME column_name VALUE level),
v AS (SELECT column_name, level,
             CAST({len(NUMERIC) - 1} + row_number() OVER (ORDER BY o.ord, level) AS INTEGER) AS slot
      FROM (SELECT DISTINCT column_name, level FROM l) JOIN {_ORDER} USING (column_name)),
cats AS (SELECT rid, v.slot, 1.0 AS value FROM l JOIN v USING (column_name, level)),
allv AS (SELECT * FROM nums WHERE value <> 0 UNION ALL SELECT * FROM cats)
SELECT {keys}, CAST(allv.slot AS INTEGER) AS slot, allv.value, {label} AS label
FROM allv JOIN base USING (rid)
"""


PREPARE_DESIGN_MATRIX = _design("base.sale_price", "base.id, base.recorded_at")
PREPARED_CSV_ROUNDTRIP = _design("coalesce(base.sale_price, 0.0)", "base.id")

CURRENT_SALES = """
SELECT id, recorded_at, sale_price FROM house_sales
QUALIFY row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC) = 1
"""

STREAM_MISSING_PROFILE = f"SELECT column_name, n_rows, n_missing, has_missing FROM ({MISSING_PROFILE})"

_ROLE = ("CASE WHEN column_name = 'id' THEN 'id' WHEN column_name = 'sale_price' THEN 'label' "
         "WHEN column_name = 'recorded_at' THEN 'time' "
         f"WHEN column_name IN ({', '.join(repr(c) for c in CATEGORICAL)}) THEN 'categorical' "
         f"WHEN column_name IN ({', '.join(repr(c) for c in NUMERIC)}) THEN 'numeric' ELSE 'other' END")

TABLE_PROFILE = f"""
SELECT CAST(column_index AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp' ELSE lower(data_type) END
         AS data_type,
       {_ROLE} AS role,
       (SELECT count(*) FROM house_sales) AS n_rows,
       CAST(count(*) OVER () AS INTEGER) AS n_columns
FROM duckdb_columns() WHERE table_name = 'house_sales'
"""


_SEGMENT = ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'unknown') AS {c}" for c in ("neighborhood", "ms_sub_class", "year_built"))
#: Number of each row's combination among those of the training rows.
ENCODE_HOUSE_SEGMENTS = f"""
WITH r AS (SELECT id, recorded_at, ('0x' || left(md5('42:' || id), 15))::BIGINT % 10000 < 2000 AS is_test, {_SEGMENT}
           FROM house_sales),
s AS (SELECT *, row_number() OVER (ORDER BY neighborhood, ms_sub_class, year_built) - 1 AS segment
      FROM (SELECT DISTINCT neighborhood, ms_sub_class, year_built FROM r WHERE NOT is_test))
SELECT id, recorded_at, is_test, segment FROM r JOIN s USING (neighborhood, ms_sub_class, year_built)
"""
