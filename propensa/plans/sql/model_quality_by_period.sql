-- Rows, responders, exact AUC, recall at 0.5 and mean score per model and month.
WITH latest AS (
  SELECT p_codmes, key_value, model_id, prob FROM (
    SELECT p_codmes, key_value, model_id, CASE WHEN isnan(prob) THEN NULL ELSE prob END AS prob,
           row_number() OVER (PARTITION BY p_codmes, key_value, model_id
                              ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM model_scores) WHERE rn = 1 AND prob IS NOT NULL),
rows_ AS (SELECT l.model_id, c.p_codmes, c.target, l.prob FROM customer_months c
          JOIN latest l ON c.p_codmes = l.p_codmes AND c.key_value = l.key_value),
ranked AS (SELECT *, rank() OVER (PARTITION BY model_id, p_codmes ORDER BY prob)
                     + (count(*) OVER (PARTITION BY model_id, p_codmes, prob) - 1) / 2.0 AS mr
           FROM rows_),
agg AS (SELECT model_id, p_codmes, count(*) AS n, count(*) FILTER (WHERE target = 1) AS p,
               sum(mr) FILTER (WHERE target = 1) AS s,
               count(*) FILTER (WHERE target = 1 AND prob >= 5e-1) AS hits, avg(prob) AS mean_prob
        FROM ranked GROUP BY model_id, p_codmes)
SELECT model_id, p_codmes, CAST(n AS BIGINT) AS rows, CAST(p AS BIGINT) AS positives,
       CASE WHEN p > 0 AND n - p > 0 THEN (s - p * (p + 1) / 2.0) / (p * (n - p)) END AS auc,
       CASE WHEN p > 0 THEN hits / p ELSE 0e0 END AS recall_at_0_5, mean_prob
FROM agg ORDER BY 1, 2
