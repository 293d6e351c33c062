"""Reference SQL (DuckDB dialect) for the exactly checkable training jobs."""

_ROWS = """rows AS (
  SELECT sale_price / 1000 AS y, 0.5 - sale_price / 1000 AS g,
         coalesce(CASE WHEN isnan(CAST(overall_qual AS DOUBLE)) THEN 0 ELSE CAST(overall_qual AS DOUBLE) END, 0) AS overall_qual,
         coalesce(CAST(garage_cars AS DOUBLE), 0) AS garage_cars,
         coalesce(CAST(fireplaces AS DOUBLE), 0) AS fireplaces,
         coalesce(CAST(full_bath AS DOUBLE), 0) AS full_bath
  FROM house_sales
  WHERE NOT ((('0x' || substr(md5('42:' || id), 1, 15))::BIGINT) % 10000 < 2000)
    AND sale_price IS NOT NULL AND NOT isnan(sale_price) AND sale_price > 0)"""

REGULARIZED_STUMP = f"""
WITH {_ROWS},
l AS (UNPIVOT rows ON overall_qual, garage_cars, fireplaces, full_bath INTO NAME feature VALUE x),
ord AS (SELECT * FROM (VALUES ('overall_qual', 0), ('garage_cars', 1), ('fireplaces', 2), ('full_bath', 3)) o(feature, k)),
tot AS (SELECT sum(g) AS G, count(*) AS H FROM rows),
byv AS (SELECT feature, x, sum(g) AS g, count(*) AS h FROM l GROUP BY feature, x),
cum AS (SELECT feature, x, sum(g) OVER w AS gl, sum(h) OVER w AS hl FROM byv
        WINDOW w AS (PARTITION BY feature ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
cand AS (SELECT c.feature, c.x AS threshold, c.gl, c.hl, t.G - c.gl AS gr, t.H - c.hl AS hr,
                c.gl * c.gl / (c.hl + 1) + (t.G - c.gl) * (t.G - c.gl) / (t.H - c.hl + 1) - t.G * t.G / (t.H + 1) AS gain
         FROM cum c, tot t WHERE t.H - c.hl > 0)
SELECT cand.feature, threshold, gain, CAST(hl AS BIGINT) AS n_left, CAST(hr AS BIGINT) AS n_right,
       -gl / (hl + 1) AS left_leaf, -gr / (hr + 1) AS right_leaf
FROM cand JOIN ord USING (feature) ORDER BY gain DESC, ord.k, threshold LIMIT 1
"""
