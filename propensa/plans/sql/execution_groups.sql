-- The ten execution groups with cut points and row counts.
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
held AS (SELECT * FROM tlv WHERE p_codmes = 201912),
vals AS (SELECT puntuacion_tlv AS v, row_number() OVER (ORDER BY puntuacion_tlv) - 1 AS i
         FROM held WHERE puntuacion_tlv IS NOT NULL),
vcnt AS (SELECT count(*) AS n FROM vals),
gqs AS (SELECT CAST(q AS DECIMAL(4, 3)) AS q
        FROM (VALUES (0.0), (0.035), (0.087), (0.237), (0.393), (0.529), (0.664), (0.787),
                     (0.862), (0.95), (1.0)) t(q)),
gpos AS (SELECT q, q * (n - 1) AS h FROM gqs, vcnt WHERE n > 0),
gedges AS (
  SELECT q, lo.v + CAST(h - floor(h) AS DOUBLE) * (hi.v - lo.v) AS edge
  FROM gpos JOIN vals lo ON lo.i = floor(gpos.h) JOIN vals hi ON hi.i = ceil(gpos.h)),
grouped AS (
  SELECT held.*,
         CASE WHEN puntuacion_tlv IS NOT NULL THEN CAST(10 - (
           SELECT count(*) FROM gedges WHERE q > 0 AND q < 1 AND edge < puntuacion_tlv) AS INTEGER)
         END AS grupo_ejec_tlv
  FROM held),
ranked_edges AS (SELECT row_number() OVER (ORDER BY q) - 1 AS k, edge FROM gedges),
counts AS (SELECT grupo_ejec_tlv, count(*) AS n FROM grouped
           WHERE grupo_ejec_tlv IS NOT NULL GROUP BY grupo_ejec_tlv)
SELECT CAST(g.range AS INTEGER) AS grupo_ejec_tlv, lo.edge AS lower_edge, hi.edge AS upper_edge,
       CAST(coalesce(counts.n, 0) AS BIGINT) AS rows
FROM range(1, 11) g
JOIN ranked_edges lo ON lo.k = 10 - g.range
JOIN ranked_edges hi ON hi.k = 11 - g.range
LEFT JOIN counts ON counts.grupo_ejec_tlv = g.range
ORDER BY 1
