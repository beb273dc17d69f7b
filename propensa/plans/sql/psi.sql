-- Population stability index of the held-out month against the other months.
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
  FROM pos JOIN ord lo ON lo.i = floor(pos.h) JOIN ord hi ON hi.i = ceil(pos.h)),
cur AS (SELECT prob AS v FROM scored WHERE p_codmes = 201912),
inner_edges AS (SELECT edge FROM edges WHERE q > 0 AND q < 1),
tagged AS (SELECT 'b' AS s, v FROM base UNION ALL SELECT 'c' AS s, v FROM cur),
binned AS (SELECT s, 1 + (SELECT count(*) FROM inner_edges WHERE edge <= v) AS bin FROM tagged),
totals AS (SELECT count(*) FILTER (WHERE s = 'b') AS bt, count(*) FILTER (WHERE s = 'c') AS ct FROM tagged),
counts AS (SELECT bin, count(*) FILTER (WHERE s = 'b') AS b, count(*) FILTER (WHERE s = 'c') AS c
           FROM binned GROUP BY bin),
hist AS (
  SELECT CAST(g.range AS INTEGER) AS bin,
         CAST(coalesce(b, 0) AS BIGINT) AS baseline_rows,
         CAST(coalesce(c, 0) AS BIGINT) AS current_rows,
         coalesce(b, 0) / nullif(bt, 0) AS baseline_share,
         coalesce(c, 0) / nullif(ct, 0) AS current_share
  FROM range(1, 11) g LEFT JOIN counts ON counts.bin = g.range, totals
  WHERE (SELECT count(*) FROM edges) > 0),
terms AS (
  SELECT CASE WHEN baseline_share = 0 THEN 1e-6 ELSE baseline_share END AS b,
         CASE WHEN current_share = 0 THEN 1e-6 ELSE current_share END AS c
  FROM hist),
val AS (SELECT CASE WHEN (SELECT bt FROM totals) > 0 AND (SELECT ct FROM totals) > 0
                    THEN (SELECT sum((c - b) * ln(c / b)) FROM terms) END AS psi_score)
SELECT CAST((SELECT bt FROM totals) AS BIGINT) AS baseline_rows,
       CAST((SELECT ct FROM totals) AS BIGINT) AS current_rows,
       psi_score,
       CASE WHEN psi_score IS NULL THEN NULL WHEN psi_score < 10e-2 THEN 'OK'
            WHEN psi_score < 25e-2 THEN 'WARN' ELSE 'ALERT' END AS psi_flag
FROM val
