-- Missing share of every customer column per month (null periods grouped).
SELECT p_codmes, column_name, CAST(rows AS BIGINT) AS rows, null_pct FROM (
  SELECT p_codmes, 'p_codmes' AS column_name, 0 AS position, count(*) AS rows, count(*) FILTER (WHERE p_codmes IS NULL OR isnan(p_codmes)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'key_value' AS column_name, 1 AS position, count(*) AS rows, count(*) FILTER (WHERE key_value IS NULL) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'grp_campecs06m' AS column_name, 2 AS position, count(*) AS rows, count(*) FILTER (WHERE grp_campecs06m IS NULL) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'prob_value' AS column_name, 3 AS position, count(*) AS rows, count(*) FILTER (WHERE prob_value IS NULL OR isnan(prob_value)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'monto' AS column_name, 4 AS position, count(*) AS rows, count(*) FILTER (WHERE monto IS NULL OR isnan(monto)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'target' AS column_name, 5 AS position, count(*) AS rows, count(*) FILTER (WHERE target IS NULL) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_edad' AS column_name, 6 AS position, count(*) AS rows, count(*) FILTER (WHERE f_edad IS NULL OR isnan(f_edad)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_antiguedad_meses' AS column_name, 7 AS position, count(*) AS rows, count(*) FILTER (WHERE f_antiguedad_meses IS NULL OR isnan(f_antiguedad_meses)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_saldo_prom_3m' AS column_name, 8 AS position, count(*) AS rows, count(*) FILTER (WHERE f_saldo_prom_3m IS NULL OR isnan(f_saldo_prom_3m)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_saldo_prom_6m' AS column_name, 9 AS position, count(*) AS rows, count(*) FILTER (WHERE f_saldo_prom_6m IS NULL OR isnan(f_saldo_prom_6m)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_num_productos' AS column_name, 10 AS position, count(*) AS rows, count(*) FILTER (WHERE f_num_productos IS NULL) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_num_tx_6m' AS column_name, 11 AS position, count(*) AS rows, count(*) FILTER (WHERE f_num_tx_6m IS NULL) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_max_monto_tx' AS column_name, 12 AS position, count(*) AS rows, count(*) FILTER (WHERE f_max_monto_tx IS NULL OR isnan(f_max_monto_tx)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_ratio_uso' AS column_name, 13 AS position, count(*) AS rows, count(*) FILTER (WHERE f_ratio_uso IS NULL OR isnan(f_ratio_uso)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_dias_mora' AS column_name, 14 AS position, count(*) AS rows, count(*) FILTER (WHERE f_dias_mora IS NULL) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_score_buro' AS column_name, 15 AS position, count(*) AS rows, count(*) FILTER (WHERE f_score_buro IS NULL OR isnan(f_score_buro)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_ingreso_est' AS column_name, 16 AS position, count(*) AS rows, count(*) FILTER (WHERE f_ingreso_est IS NULL OR isnan(f_ingreso_est)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_flag_nomina' AS column_name, 17 AS position, count(*) AS rows, count(*) FILTER (WHERE f_flag_nomina IS NULL) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_flag_digital' AS column_name, 18 AS position, count(*) AS rows, count(*) FILTER (WHERE f_flag_digital IS NULL) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_var_saldo' AS column_name, 19 AS position, count(*) AS rows, count(*) FILTER (WHERE f_var_saldo IS NULL OR isnan(f_var_saldo)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_resp_camp_prev' AS column_name, 20 AS position, count(*) AS rows, count(*) FILTER (WHERE f_resp_camp_prev IS NULL OR isnan(f_resp_camp_prev)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_nps' AS column_name, 21 AS position, count(*) AS rows, count(*) FILTER (WHERE f_nps IS NULL OR isnan(f_nps)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'f_ratio_pago' AS column_name, 22 AS position, count(*) AS rows, count(*) FILTER (WHERE f_ratio_pago IS NULL OR isnan(f_ratio_pago)) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'segmento' AS column_name, 23 AS position, count(*) AS rows, count(*) FILTER (WHERE segmento IS NULL) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'canal_pref' AS column_name, 24 AS position, count(*) AS rows, count(*) FILTER (WHERE canal_pref IS NULL) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'ubigeo' AS column_name, 25 AS position, count(*) AS rows, count(*) FILTER (WHERE ubigeo IS NULL) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'comentario' AS column_name, 26 AS position, count(*) AS rows, count(*) FILTER (WHERE comentario IS NULL) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes
  UNION ALL SELECT p_codmes, 'fec_carga' AS column_name, 27 AS position, count(*) AS rows, count(*) FILTER (WHERE fec_carga IS NULL) * 100e0 / count(*) AS null_pct FROM customer_months GROUP BY p_codmes)
ORDER BY p_codmes, position
