-- Headline figures of the latest propension_tarjeta run.
WITH latest AS (
  SELECT * FROM run_history WHERE experiment = 'propension_tarjeta'
  ORDER BY start_time DESC, run_id DESC LIMIT 1),
m AS (
  SELECT run_id, start_time, coalesce(tags['champion'], 'n/a') AS champion,
         CASE WHEN isnan(metrics['val_psi']) THEN NULL ELSE metrics['val_psi'] END AS psi,
         CASE WHEN isnan(metrics['val_auc']) THEN NULL ELSE metrics['val_auc'] END AS auc_val,
         CASE WHEN isnan(metrics['val_recall_0.5']) THEN NULL ELSE metrics['val_recall_0.5'] END AS recall_at_0_5
  FROM latest)
SELECT run_id, start_time, champion, psi,
       CASE WHEN psi IS NULL THEN NULL WHEN psi < 10e-2 THEN 'OK' WHEN psi < 25e-2 THEN 'WARN' ELSE 'ALERT' END AS psi_flag,
       auc_val, recall_at_0_5
FROM m
