"""Reference SQL (DuckDB dialect) for the jobs that explain stored models."""

_NAMED = """splits AS (SELECT *, CASE WHEN level IS NULL THEN feature ELSE feature || '_' || level END AS fname
                   FROM tree_nodes WHERE leaf IS NULL)"""

IMPORTANCE_BY_TYPE = f"""
WITH {_NAMED}
SELECT model_id, fname AS feature, count(*) AS weight, avg(gain) AS gain, avg(cover) AS cover,
       sum(gain) AS total_gain, sum(cover) AS total_cover
FROM splits GROUP BY model_id, fname
"""

_IMPORTANCE = f"""
WITH {_NAMED},
t AS (SELECT model_id, fname, any_value(feature) AS source, avg(gain) AS g FROM splits GROUP BY model_id, fname),
imp AS (SELECT model_id, fname AS feature, source, g / sum(g) OVER (PARTITION BY model_id) AS importance FROM t)"""

FEATURE_IMPORTANCE = _IMPORTANCE + "\nSELECT model_id, feature, importance FROM imp"

IMPORTANCE_BY_SOURCE = _IMPORTANCE + """
SELECT model_id, source, count(*) AS n_features, sum(importance) AS importance FROM imp GROUP BY model_id, source
"""

IMPORTANCE_RANKING = _IMPORTANCE + """
, r AS (SELECT model_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature)
                              AS INTEGER) AS rank, feature, importance FROM imp)
SELECT * FROM r WHERE rank <= 10
"""

IMPORTANCE_HISTORY = _IMPORTANCE + """
, runs AS (SELECT model_id, trained_at, row_number() OVER (ORDER BY trained_at, model_id) AS run FROM model_registry),
src AS (SELECT model_id, source, sum(importance) AS importance FROM imp GROUP BY model_id, source),
h AS (SELECT runs.run, src.model_id, runs.trained_at, src.source, src.importance FROM src JOIN runs USING (model_id))
SELECT CAST(h.run AS INTEGER) AS run, h.model_id, h.trained_at, h.source, h.importance,
       CASE WHEN h.run = 1 THEN NULL ELSE coalesce(p.importance, 0.0) END AS previous,
       h.importance - CASE WHEN h.run = 1 THEN NULL ELSE coalesce(p.importance, 0.0) END AS change
FROM h LEFT JOIN h p ON p.run = h.run - 1 AND p.source = h.source
"""

_WALK = """
WITH RECURSIVE walk(model_id, tree, node, depth, path) AS (
  SELECT model_id, tree, 0, 0, []::INTEGER[] FROM tree_nodes WHERE node = 0
  UNION ALL
  SELECT n.model_id, n.tree, c.child, w.depth + 1, list_append(w.path, c.branch)
  FROM walk w JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree = w.tree AND n.node = w.node
  CROSS JOIN LATERAL (SELECT n.yes AS child, 0 AS branch UNION ALL SELECT n.no, 1) c
  WHERE n.leaf IS NULL
)"""

TREE_STRUCTURE_SUMMARY = _WALK + """
, d AS (SELECT model_id, tree, node, max(depth) AS depth FROM walk GROUP BY ALL)
SELECT t.model_id, t.tree, count(*) AS n_nodes, count(t.leaf) AS n_leaves,
       CAST(max(CASE WHEN t.leaf IS NOT NULL THEN d.depth END) AS INTEGER) AS depth,
       sum(CASE WHEN t.leaf IS NULL THEN t.gain END) AS total_gain,
       max(CASE WHEN t.node = 0 THEN t.cover END) AS root_cover, min(t.leaf) AS min_leaf, max(t.leaf) AS max_leaf
FROM tree_nodes t LEFT JOIN d USING (model_id, tree, node)
GROUP BY t.model_id, t.tree
"""

EXPORT_MODEL_DUMP = _WALK + """
, pos AS (SELECT *, CAST(row_number() OVER (PARTITION BY model_id, tree ORDER BY path) AS INTEGER) AS line_no
          FROM walk WHERE node IS NOT NULL)
SELECT t.model_id, t.tree, t.node, p.line_no,
  repeat(chr(9), p.depth) || CASE WHEN t.leaf IS NULL THEN
    t.node::VARCHAR || ':[' || CASE WHEN t.level IS NULL THEN t.feature ELSE t.feature || '_' || t.level END
    || '<' || t.threshold::VARCHAR || '] yes=' || t.yes::VARCHAR || ',no=' || t.no::VARCHAR
    || ',missing=' || t.missing::VARCHAR || ',gain=' || t.gain::VARCHAR || ',cover=' || t.cover::VARCHAR
  ELSE t.node::VARCHAR || ':leaf=' || t.leaf::VARCHAR || ',cover=' || t.cover::VARCHAR END AS line
FROM tree_nodes t JOIN pos p USING (model_id, tree, node)
"""
