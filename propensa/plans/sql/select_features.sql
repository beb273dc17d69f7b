-- Model features (numeric or boolean, not one of the six reserved columns) kept after
-- dropping columns more than 80 % missing, numbered in table order.
SELECT CAST(row_number() OVER (ORDER BY position) AS INTEGER) AS position, feature FROM (
  SELECT 'f_edad' AS feature, 0 AS position, count(*) FILTER (WHERE f_edad IS NULL OR isnan(f_edad)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_antiguedad_meses' AS feature, 1 AS position, count(*) FILTER (WHERE f_antiguedad_meses IS NULL OR isnan(f_antiguedad_meses)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_saldo_prom_3m' AS feature, 2 AS position, count(*) FILTER (WHERE f_saldo_prom_3m IS NULL OR isnan(f_saldo_prom_3m)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_saldo_prom_6m' AS feature, 3 AS position, count(*) FILTER (WHERE f_saldo_prom_6m IS NULL OR isnan(f_saldo_prom_6m)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_num_productos' AS feature, 4 AS position, count(*) FILTER (WHERE f_num_productos IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_num_tx_6m' AS feature, 5 AS position, count(*) FILTER (WHERE f_num_tx_6m IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_max_monto_tx' AS feature, 6 AS position, count(*) FILTER (WHERE f_max_monto_tx IS NULL OR isnan(f_max_monto_tx)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_ratio_uso' AS feature, 7 AS position, count(*) FILTER (WHERE f_ratio_uso IS NULL OR isnan(f_ratio_uso)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_dias_mora' AS feature, 8 AS position, count(*) FILTER (WHERE f_dias_mora IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_score_buro' AS feature, 9 AS position, count(*) FILTER (WHERE f_score_buro IS NULL OR isnan(f_score_buro)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_ingreso_est' AS feature, 10 AS position, count(*) FILTER (WHERE f_ingreso_est IS NULL OR isnan(f_ingreso_est)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_flag_nomina' AS feature, 11 AS position, count(*) FILTER (WHERE f_flag_nomina IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_flag_digital' AS feature, 12 AS position, count(*) FILTER (WHERE f_flag_digital IS NULL) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_var_saldo' AS feature, 13 AS position, count(*) FILTER (WHERE f_var_saldo IS NULL OR isnan(f_var_saldo)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_resp_camp_prev' AS feature, 14 AS position, count(*) FILTER (WHERE f_resp_camp_prev IS NULL OR isnan(f_resp_camp_prev)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_nps' AS feature, 15 AS position, count(*) FILTER (WHERE f_nps IS NULL OR isnan(f_nps)) * 100e0 / count(*) AS pct FROM customer_months
  UNION ALL SELECT 'f_ratio_pago' AS feature, 16 AS position, count(*) FILTER (WHERE f_ratio_pago IS NULL OR isnan(f_ratio_pago)) * 100e0 / count(*) AS pct FROM customer_months)
WHERE pct <= 80e0 ORDER BY position
