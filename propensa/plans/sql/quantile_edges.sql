-- Exact decile edges of the production model's baseline scores (all periods but 201912).
WITH latest AS (
  SELECT p_codmes, key_value, prob FROM (
    SELECT p_codmes, key_value,
           CASE WHEN isnan(prob) THEN NULL ELSE prob END AS prob,
           row_number() OVER (PARTITION BY p_codmes, key_value
                              ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM model_scores WHERE model_id = 'prop-gbt-v3') WHERE rn = 1),
scored AS (
  SELECT c.p_codmes, c.key_value, c.target, l.prob
  FROM customer_months c
  JOIN latest l ON c.p_codmes = l.p_codmes AND c.key_value = l.key_value
  WHERE l.prob IS NOT NULL),
base AS (SELECT prob AS v FROM scored WHERE p_codmes <> 201912),
ord AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS i FROM base),
cnt AS (SELECT count(*) AS n FROM base),
qs AS (SELECT CAST(q AS DECIMAL(4, 3)) AS q
       FROM (VALUES (0.0), (0.1), (0.2), (0.3), (0.4), (0.5), (0.6), (0.7), (0.8), (0.9), (1.0)) t(q)),
pos AS (SELECT q, q * (n - 1) AS h FROM qs, cnt WHERE n > 0),
edges AS (
  SELECT CAST(q AS DOUBLE) AS q, lo.v + CAST(h - floor(h) AS DOUBLE) * (hi.v - lo.v) AS edge
  FROM pos JOIN ord lo ON lo.i = floor(pos.h) JOIN ord hi ON hi.i = ceil(pos.h))
SELECT q, edge FROM edges ORDER BY q
