-- Mean predicted probability against observed response rate per score decile.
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
cur AS (SELECT * FROM scored WHERE p_codmes = 201912),
cord AS (SELECT prob AS v, row_number() OVER (ORDER BY prob) - 1 AS i FROM cur),
ccnt AS (SELECT count(*) AS n FROM cur),
cqs AS (SELECT CAST(q AS DECIMAL(4, 3)) AS q
        FROM (VALUES (0.1), (0.2), (0.3), (0.4), (0.5), (0.6), (0.7), (0.8), (0.9)) t(q)),
cpos AS (SELECT q, q * (n - 1) AS h FROM cqs, ccnt WHERE n > 0),
cedges AS (
  SELECT lo.v + CAST(h - floor(h) AS DOUBLE) * (hi.v - lo.v) AS edge
  FROM cpos JOIN cord lo ON lo.i = floor(cpos.h) JOIN cord hi ON hi.i = ceil(cpos.h)),
deciles AS (
  SELECT p_codmes, key_value, prob, target,
         CAST(10 - (SELECT count(*) FROM cedges WHERE edge < prob) AS INTEGER) AS decil
  FROM cur)
SELECT decil, CAST(count(*) AS BIGINT) AS rows, avg(prob) AS mean_prob,
       avg(CASE WHEN target = 1 THEN 1e0 ELSE 0e0 END) AS positive_rate,
       avg(prob) - avg(CASE WHEN target = 1 THEN 1e0 ELSE 0e0 END) AS gap
FROM deciles GROUP BY decil ORDER BY decil
