-- Number of runs of propension_tarjeta and which trend metrics any run recorded.
WITH runs AS (SELECT * FROM run_history WHERE experiment = 'propension_tarjeta')
SELECT CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
       coalesce(bool_or(metrics['champion_auc_test'] IS NOT NULL AND NOT isnan(metrics['champion_auc_test'])), false) AS has_auc_test,
       coalesce(bool_or(metrics['val_auc'] IS NOT NULL AND NOT isnan(metrics['val_auc'])), false) AS has_auc_val,
       coalesce(bool_or(metrics['val_psi'] IS NOT NULL AND NOT isnan(metrics['val_psi'])), false) AS has_psi
FROM runs
