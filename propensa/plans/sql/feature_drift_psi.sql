-- PSI of every f_ feature: 201912 against all other months (null periods included).
WITH vals AS (SELECT * FROM (
  SELECT 'f_edad' AS grp, p_codmes, CAST(f_edad AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_antiguedad_meses' AS grp, p_codmes, CAST(f_antiguedad_meses AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_saldo_prom_3m' AS grp, p_codmes, CAST(f_saldo_prom_3m AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_saldo_prom_6m' AS grp, p_codmes, CAST(f_saldo_prom_6m AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_num_productos' AS grp, p_codmes, CAST(f_num_productos AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_num_tx_6m' AS grp, p_codmes, CAST(f_num_tx_6m AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_max_monto_tx' AS grp, p_codmes, CAST(f_max_monto_tx AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_ratio_uso' AS grp, p_codmes, CAST(f_ratio_uso AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_dias_mora' AS grp, p_codmes, CAST(f_dias_mora AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_score_buro' AS grp, p_codmes, CAST(f_score_buro AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_ingreso_est' AS grp, p_codmes, CAST(f_ingreso_est AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_flag_nomina' AS grp, p_codmes, CAST(f_flag_nomina AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_flag_digital' AS grp, p_codmes, CAST(f_flag_digital AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_var_saldo' AS grp, p_codmes, CAST(f_var_saldo AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_resp_camp_prev' AS grp, p_codmes, CAST(f_resp_camp_prev AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_nps' AS grp, p_codmes, CAST(f_nps AS DOUBLE) AS v FROM customer_months
  UNION ALL SELECT 'f_ratio_pago' AS grp, p_codmes, CAST(f_ratio_pago AS DOUBLE) AS v FROM customer_months) WHERE v IS NOT NULL AND NOT isnan(v)),
base AS (SELECT grp, v FROM vals WHERE p_codmes IS DISTINCT FROM 201912),
cur AS (SELECT grp, v FROM vals WHERE p_codmes = 201912),
ord AS (SELECT grp, v, row_number() OVER (PARTITION BY grp ORDER BY v) - 1 AS i FROM base),
cnt AS (SELECT grp, count(*) AS n FROM base GROUP BY grp),
qs AS (SELECT CAST(q AS DECIMAL(4, 3)) AS q FROM (VALUES (0.0), (0.1), (0.2), (0.3), (0.4), (0.5), (0.6), (0.7), (0.8), (0.9), (1.0)) t(q)),
pos AS (SELECT grp, q, q * (n - 1) AS h FROM qs, cnt),
edges AS (
  SELECT pos.grp, CAST(q AS DOUBLE) AS q, lo.v + CAST(h - floor(h) AS DOUBLE) * (hi.v - lo.v) AS edge
  FROM pos JOIN ord lo ON lo.grp = pos.grp AND lo.i = floor(pos.h)
           JOIN ord hi ON hi.grp = pos.grp AND hi.i = ceil(pos.h)),
inner_edges AS (SELECT grp, edge FROM edges WHERE q > 0 AND q < 1),
tagged AS (SELECT 'b' AS s, grp, v FROM base UNION ALL
           SELECT 'c' AS s, grp, v FROM cur WHERE grp IN (SELECT grp FROM cnt)),
binned AS (SELECT s, grp, 1 + (SELECT count(*) FROM inner_edges e
                               WHERE e.grp = t.grp AND e.edge <= t.v) AS bin FROM tagged t),
totals AS (SELECT c.grp, count(*) FILTER (WHERE s = 'b') AS bt, count(*) FILTER (WHERE s = 'c') AS ct
           FROM cnt c LEFT JOIN binned b ON b.grp = c.grp GROUP BY c.grp),
counts AS (SELECT grp, bin, count(*) FILTER (WHERE s = 'b') AS b, count(*) FILTER (WHERE s = 'c') AS c
           FROM binned GROUP BY grp, bin),
terms AS (
  SELECT totals.grp, bt, ct,
         CASE WHEN coalesce(b, 0) = 0 THEN 1e-6 ELSE b / bt END AS bs,
         CASE WHEN coalesce(c, 0) = 0 THEN 1e-6 ELSE c / ct END AS cs
  FROM totals CROSS JOIN range(1, 11) g
  LEFT JOIN counts ON counts.grp = totals.grp AND counts.bin = g.range),
psi AS (SELECT grp, max(bt) AS bt, max(ct) AS ct,
               CASE WHEN max(bt) > 0 AND max(ct) > 0 THEN sum((cs - bs) * ln(cs / bs)) END AS psi
        FROM terms GROUP BY grp),
names AS (SELECT * FROM (VALUES ('f_edad'), ('f_antiguedad_meses'), ('f_saldo_prom_3m'), ('f_saldo_prom_6m'), ('f_num_productos'), ('f_num_tx_6m'), ('f_max_monto_tx'), ('f_ratio_uso'), ('f_dias_mora'), ('f_score_buro'), ('f_ingreso_est'), ('f_flag_nomina'), ('f_flag_digital'), ('f_var_saldo'), ('f_resp_camp_prev'), ('f_nps'), ('f_ratio_pago')) t(feature)),
sizes AS (SELECT grp, count(*) FILTER (WHERE p_codmes IS DISTINCT FROM 201912) AS bv,
                 count(*) FILTER (WHERE p_codmes = 201912) AS cv FROM vals GROUP BY grp)
SELECT feature, CAST(coalesce(bv, 0) AS BIGINT) AS baseline_values, CAST(coalesce(cv, 0) AS BIGINT) AS current_values,
       psi AS psi_score, CASE WHEN psi IS NULL THEN NULL WHEN psi < 10e-2 THEN 'OK' WHEN psi < 25e-2 THEN 'WARN' ELSE 'ALERT' END AS psi_flag
FROM names LEFT JOIN sizes ON sizes.grp = feature LEFT JOIN psi ON psi.grp = feature ORDER BY 1
