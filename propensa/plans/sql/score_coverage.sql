-- Per month: customer rows, rows with a current production score, orphan scored keys.
WITH latest AS (
  SELECT p_codmes, key_value, CASE WHEN isnan(prob) THEN NULL ELSE prob END AS prob
  FROM (SELECT *, row_number() OVER (PARTITION BY p_codmes, key_value
                                     ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM model_scores WHERE model_id = 'prop-gbt-v3') WHERE rn = 1),
cust AS (SELECT p_codmes, key_value FROM customer_months WHERE p_codmes IS NOT NULL),
periods AS (SELECT p_codmes FROM cust UNION SELECT p_codmes FROM latest WHERE p_codmes IS NOT NULL),
c AS (SELECT p_codmes, count(*) AS n FROM cust GROUP BY p_codmes),
s AS (SELECT c.p_codmes, count(*) AS n FROM cust c
      JOIN latest l ON c.p_codmes = l.p_codmes AND c.key_value = l.key_value
      WHERE l.prob IS NOT NULL GROUP BY c.p_codmes),
o AS (SELECT l.p_codmes, count(DISTINCT l.key_value) AS n FROM latest l
      WHERE NOT EXISTS (SELECT 1 FROM cust c WHERE c.p_codmes = l.p_codmes AND c.key_value = l.key_value)
      GROUP BY l.p_codmes)
SELECT periods.p_codmes, CAST(coalesce(c.n, 0) AS BIGINT) AS customer_rows,
       CAST(coalesce(s.n, 0) AS BIGINT) AS scored_rows, CAST(coalesce(o.n, 0) AS BIGINT) AS orphan_keys
FROM periods LEFT JOIN c USING (p_codmes) LEFT JOIN s USING (p_codmes) LEFT JOIN o USING (p_codmes)
ORDER BY 1
