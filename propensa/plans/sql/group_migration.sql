-- Customers moving between execution groups from 201911 to 201912.
WITH latest AS (
  SELECT p_codmes, key_value, prob FROM (
    SELECT p_codmes, key_value,
           CASE WHEN isnan(prob) THEN NULL ELSE prob END AS prob,
           row_number() OVER (PARTITION BY p_codmes, key_value
                              ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM model_scores WHERE model_id = 'prop-gbt-v3') WHERE rn = 1),
cleaned AS (
  SELECT c.p_codmes, c.key_value, c.grp_campecs06m, l.prob,
         CASE c.grp_campecs06m WHEN 'G1' THEN 66e-3 WHEN 'G2' THEN 28e-3
              WHEN 'G3' THEN 22e-3 WHEN 'G4' THEN 8e-3 ELSE 4e-3 END AS prob_frescura,
         coalesce(round_even(CASE WHEN isnan(c.prob_value) THEN NULL ELSE c.prob_value END * 1e4, 0) / 1e4,
                  1e-6) AS prob_value,
         round_even(CASE WHEN isnan(c.monto) THEN NULL ELSE c.monto END * 1e4, 0) / 1e4 AS monto
  FROM customer_months c
  LEFT JOIN latest l ON c.p_codmes = l.p_codmes AND c.key_value = l.key_value
  WHERE c.p_codmes IS NOT NULL),
tlv AS (
  SELECT *, prob * prob_value * CASE WHEN monto > -1 THEN ln(monto + 1) END * prob_frescura
            AS puntuacion_tlv
  FROM cleaned),
vals AS (SELECT p_codmes AS grp, puntuacion_tlv AS v,
                 row_number() OVER (PARTITION BY p_codmes ORDER BY puntuacion_tlv) - 1 AS i
          FROM tlv WHERE puntuacion_tlv IS NOT NULL),
vcnt AS (SELECT grp, count(*) AS n FROM vals GROUP BY grp),
gqs AS (SELECT CAST(q AS DECIMAL(4, 3)) AS q
        FROM (VALUES (0.035), (0.087), (0.237), (0.393), (0.529), (0.664), (0.787), (0.862), (0.95)) t(q)),
gpos AS (SELECT grp, q, q * (n - 1) AS h FROM gqs, vcnt),
gedges AS (
  SELECT gpos.grp, lo.v + CAST(h - floor(h) AS DOUBLE) * (hi.v - lo.v) AS edge
  FROM gpos JOIN vals lo ON lo.grp = gpos.grp AND lo.i = floor(gpos.h)
            JOIN vals hi ON hi.grp = gpos.grp AND hi.i = ceil(gpos.h)),
grouped AS (
  SELECT t.*, CASE WHEN puntuacion_tlv IS NOT NULL THEN CAST(10 - (
           SELECT count(*) FROM gedges e WHERE e.grp = t.p_codmes AND e.edge < t.puntuacion_tlv) AS INTEGER)
         END AS grupo_ejec_tlv
  FROM tlv t),
best AS (SELECT p_codmes, key_value, min(grupo_ejec_tlv) AS g FROM grouped
         WHERE grupo_ejec_tlv IS NOT NULL AND p_codmes IN (201911, 201912) GROUP BY 1, 2)
SELECT a.g AS from_group, b.g AS to_group, CAST(count(DISTINCT a.key_value) AS BIGINT) AS customers
FROM best a JOIN best b ON a.key_value = b.key_value AND a.p_codmes = 201911 AND b.p_codmes = 201912
GROUP BY 1, 2 ORDER BY 1, 2
