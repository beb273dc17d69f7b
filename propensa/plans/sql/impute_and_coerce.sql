-- Model-ready values of every f_ column; measures rounded without filling.
SELECT round_even(CASE WHEN isnan(p_codmes) THEN NULL ELSE p_codmes END * 1e4, 0) / 1e4 AS p_codmes,
       key_value, target,
       round_even(CASE WHEN isnan(prob_value) THEN NULL ELSE prob_value END * 1e4, 0) / 1e4 AS prob_value,
       round_even(CASE WHEN isnan(monto) THEN NULL ELSE monto END * 1e4, 0) / 1e4 AS monto,
       round_even(CAST(CAST(CASE WHEN CAST(f_edad AS DOUBLE) IS NULL OR isnan(CAST(f_edad AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_edad AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_edad,
       round_even(CAST(CAST(CASE WHEN CAST(f_antiguedad_meses AS DOUBLE) IS NULL OR isnan(CAST(f_antiguedad_meses AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_antiguedad_meses AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_antiguedad_meses,
       round_even(CAST(CAST(CASE WHEN CAST(f_saldo_prom_3m AS DOUBLE) IS NULL OR isnan(CAST(f_saldo_prom_3m AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_saldo_prom_3m AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_saldo_prom_3m,
       round_even(CAST(CAST(CASE WHEN CAST(f_saldo_prom_6m AS DOUBLE) IS NULL OR isnan(CAST(f_saldo_prom_6m AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_saldo_prom_6m AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_saldo_prom_6m,
       round_even(CAST(CAST(CASE WHEN CAST(f_num_productos AS DOUBLE) IS NULL OR isnan(CAST(f_num_productos AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_num_productos AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_num_productos,
       round_even(CAST(CAST(CASE WHEN CAST(f_num_tx_6m AS DOUBLE) IS NULL OR isnan(CAST(f_num_tx_6m AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_num_tx_6m AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_num_tx_6m,
       round_even(CAST(CAST(CASE WHEN CAST(f_max_monto_tx AS DOUBLE) IS NULL OR isnan(CAST(f_max_monto_tx AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_max_monto_tx AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_max_monto_tx,
       round_even(CAST(CAST(CASE WHEN CAST(f_ratio_uso AS DOUBLE) IS NULL OR isnan(CAST(f_ratio_uso AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_ratio_uso AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_ratio_uso,
       round_even(CAST(CAST(CASE WHEN CAST(f_dias_mora AS DOUBLE) IS NULL OR isnan(CAST(f_dias_mora AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_dias_mora AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_dias_mora,
       round_even(CAST(CAST(CASE WHEN CAST(f_score_buro AS DOUBLE) IS NULL OR isnan(CAST(f_score_buro AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_score_buro AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_score_buro,
       round_even(CAST(CAST(CASE WHEN CAST(f_ingreso_est AS DOUBLE) IS NULL OR isnan(CAST(f_ingreso_est AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_ingreso_est AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_ingreso_est,
       round_even(CAST(CAST(CASE WHEN CAST(f_flag_nomina AS DOUBLE) IS NULL OR isnan(CAST(f_flag_nomina AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_flag_nomina AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_flag_nomina,
       round_even(CAST(CAST(CASE WHEN CAST(f_flag_digital AS DOUBLE) IS NULL OR isnan(CAST(f_flag_digital AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_flag_digital AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_flag_digital,
       round_even(CAST(CAST(CASE WHEN CAST(f_var_saldo AS DOUBLE) IS NULL OR isnan(CAST(f_var_saldo AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_var_saldo AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_var_saldo,
       round_even(CAST(CAST(CASE WHEN CAST(f_resp_camp_prev AS DOUBLE) IS NULL OR isnan(CAST(f_resp_camp_prev AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_resp_camp_prev AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_resp_camp_prev,
       round_even(CAST(CAST(CASE WHEN CAST(f_nps AS DOUBLE) IS NULL OR isnan(CAST(f_nps AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_nps AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_nps,
       round_even(CAST(CAST(CASE WHEN CAST(f_ratio_pago AS DOUBLE) IS NULL OR isnan(CAST(f_ratio_pago AS DOUBLE)) THEN -9999999e0 ELSE CAST(f_ratio_pago AS DOUBLE) END AS FLOAT) AS DOUBLE) * 1e4, 0) / 1e4 AS f_ratio_pago
FROM customer_months
