-- Lifetime-value score of every customer row with a period.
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
  FROM cleaned)
SELECT p_codmes, key_value, prob, prob_frescura, prob_value, monto, puntuacion_tlv FROM tlv
