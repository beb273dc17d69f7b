-- Runs of experiment propension_tarjeta with their trend metrics.
WITH runs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS rn
                 FROM run_history WHERE experiment = 'propension_tarjeta') WHERE rn = 1)
SELECT substr(run_id, 1, 8) AS run_id, start_time,
       params['validation_codmes'] AS validation_codmes,
       tags['champion'] AS champion,
       CASE WHEN isnan(metrics['champion_auc_test']) THEN NULL ELSE metrics['champion_auc_test'] END AS auc_test,
       CASE WHEN isnan(metrics['val_auc']) THEN NULL ELSE metrics['val_auc'] END AS auc_val,
       CASE WHEN isnan(metrics['val_psi']) THEN NULL ELSE metrics['val_psi'] END AS psi,
       CASE WHEN isnan(metrics['champion_decay_pct']) THEN NULL ELSE metrics['champion_decay_pct'] END AS decay_pct
FROM runs ORDER BY start_time, run_id
