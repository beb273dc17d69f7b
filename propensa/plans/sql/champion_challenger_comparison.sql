-- Month-by-month exact AUC of the production and challenger models on rows both scored.
WITH latest AS (
  SELECT p_codmes, key_value, model_id, prob FROM (
    SELECT p_codmes, key_value, model_id, CASE WHEN isnan(prob) THEN NULL ELSE prob END AS prob,
           row_number() OVER (PARTITION BY p_codmes, key_value, model_id
                              ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM model_scores WHERE model_id IN ('prop-gbt-v3', 'prop-gbt-v4')) WHERE rn = 1 AND prob IS NOT NULL),
rows_ AS (
  SELECT c.p_codmes, c.target, a.prob AS pa, b.prob AS pb FROM customer_months c
  JOIN latest a ON a.model_id = 'prop-gbt-v3' AND c.p_codmes = a.p_codmes AND c.key_value = a.key_value
  JOIN latest b ON b.model_id = 'prop-gbt-v4' AND c.p_codmes = b.p_codmes AND c.key_value = b.key_value),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY p_codmes ORDER BY pa)
            + (count(*) OVER (PARTITION BY p_codmes, pa) - 1) / 2.0 AS ra,
            rank() OVER (PARTITION BY p_codmes ORDER BY pb)
            + (count(*) OVER (PARTITION BY p_codmes, pb) - 1) / 2.0 AS rb
  FROM rows_),
agg AS (SELECT p_codmes, count(*) AS n, count(*) FILTER (WHERE target = 1) AS p,
               sum(ra) FILTER (WHERE target = 1) AS sa, sum(rb) FILTER (WHERE target = 1) AS sb
        FROM ranked GROUP BY p_codmes),
aucs AS (
  SELECT p_codmes, n, p,
         CASE WHEN p > 0 AND n - p > 0 THEN (sa - p * (p + 1) / 2.0) / (p * (n - p)) END AS a,
         CASE WHEN p > 0 AND n - p > 0 THEN (sb - p * (p + 1) / 2.0) / (p * (n - p)) END AS b
  FROM agg)
SELECT p_codmes, CAST(n AS BIGINT) AS rows, CAST(p AS BIGINT) AS positives,
       a AS auc_production, b AS auc_challenger,
       CASE WHEN a IS NULL OR b IS NULL THEN 'tie' WHEN a > b THEN 'production'
            WHEN b > a THEN 'challenger' ELSE 'tie' END AS better
FROM aucs ORDER BY 1
