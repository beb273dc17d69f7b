-- Exact ROC AUC (ties count one half) of the production model in 201912.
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
cur AS (SELECT prob, target FROM scored WHERE p_codmes = 201912),
ranked AS (
  SELECT target, rank() OVER (ORDER BY prob) + (count(*) OVER (PARTITION BY prob) - 1) / 2.0 AS mr
  FROM cur),
agg AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE target = 1) AS p,
         sum(mr) FILTER (WHERE target = 1) AS s
  FROM ranked)
SELECT CAST(n AS BIGINT) AS rows, CAST(p AS BIGINT) AS positives,
       CASE WHEN p > 0 AND n - p > 0 THEN (s - p * (p + 1) / 2.0) / (p * (n - p)) END AS auc
FROM agg
