-- Share of 201912 responders scored at or above 0.5.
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
agg AS (SELECT count(*) FILTER (WHERE target = 1) AS positives,
               count(*) FILTER (WHERE target = 1 AND prob >= 5e-1) AS hits FROM cur)
SELECT 5e-1 AS threshold, CAST(positives AS BIGINT) AS positives, CAST(hits AS BIGINT) AS hits,
       CASE WHEN positives > 0 THEN hits / positives ELSE 0e0 END AS recall
FROM agg
