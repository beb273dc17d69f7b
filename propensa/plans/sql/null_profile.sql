-- Missing share of every customer column and whether it is too sparse to keep.
WITH p AS (
  SELECT 'p_codmes' AS column_name, 0 AS position, count(*) FILTER (WHERE p_codmes IS NULL OR isnan(p_codmes)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'key_value' AS column_name, 1 AS position, count(*) FILTER (WHERE key_value IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'grp_campecs06m' AS column_name, 2 AS position, count(*) FILTER (WHERE grp_campecs06m IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'prob_value' AS column_name, 3 AS position, count(*) FILTER (WHERE prob_value IS NULL OR isnan(prob_value)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'monto' AS column_name, 4 AS position, count(*) FILTER (WHERE monto IS NULL OR isnan(monto)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'target' AS column_name, 5 AS position, count(*) FILTER (WHERE target IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_edad' AS column_name, 6 AS position, count(*) FILTER (WHERE f_edad IS NULL OR isnan(f_edad)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_antiguedad_meses' AS column_name, 7 AS position, count(*) FILTER (WHERE f_antiguedad_meses IS NULL OR isnan(f_antiguedad_meses)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_saldo_prom_3m' AS column_name, 8 AS position, count(*) FILTER (WHERE f_saldo_prom_3m IS NULL OR isnan(f_saldo_prom_3m)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_saldo_prom_6m' AS column_name, 9 AS position, count(*) FILTER (WHERE f_saldo_prom_6m IS NULL OR isnan(f_saldo_prom_6m)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_num_productos' AS column_name, 10 AS position, count(*) FILTER (WHERE f_num_productos IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_num_tx_6m' AS column_name, 11 AS position, count(*) FILTER (WHERE f_num_tx_6m IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_max_monto_tx' AS column_name, 12 AS position, count(*) FILTER (WHERE f_max_monto_tx IS NULL OR isnan(f_max_monto_tx)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_ratio_uso' AS column_name, 13 AS position, count(*) FILTER (WHERE f_ratio_uso IS NULL OR isnan(f_ratio_uso)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_dias_mora' AS column_name, 14 AS position, count(*) FILTER (WHERE f_dias_mora IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_score_buro' AS column_name, 15 AS position, count(*) FILTER (WHERE f_score_buro IS NULL OR isnan(f_score_buro)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_ingreso_est' AS column_name, 16 AS position, count(*) FILTER (WHERE f_ingreso_est IS NULL OR isnan(f_ingreso_est)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_flag_nomina' AS column_name, 17 AS position, count(*) FILTER (WHERE f_flag_nomina IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_flag_digital' AS column_name, 18 AS position, count(*) FILTER (WHERE f_flag_digital IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_var_saldo' AS column_name, 19 AS position, count(*) FILTER (WHERE f_var_saldo IS NULL OR isnan(f_var_saldo)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_resp_camp_prev' AS column_name, 20 AS position, count(*) FILTER (WHERE f_resp_camp_prev IS NULL OR isnan(f_resp_camp_prev)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_nps' AS column_name, 21 AS position, count(*) FILTER (WHERE f_nps IS NULL OR isnan(f_nps)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_ratio_pago' AS column_name, 22 AS position, count(*) FILTER (WHERE f_ratio_pago IS NULL OR isnan(f_ratio_pago)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'segmento' AS column_name, 23 AS position, count(*) FILTER (WHERE segmento IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'canal_pref' AS column_name, 24 AS position, count(*) FILTER (WHERE canal_pref IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'ubigeo' AS column_name, 25 AS position, count(*) FILTER (WHERE ubigeo IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'comentario' AS column_name, 26 AS position, count(*) FILTER (WHERE comentario IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'fec_carga' AS column_name, 27 AS position, count(*) FILTER (WHERE fec_carga IS NULL) * 100e0 / count(*) AS pct FROM customer_months)
SELECT column_name, pct AS null_pct, pct > 80e0 AS dropped FROM p ORDER BY position
