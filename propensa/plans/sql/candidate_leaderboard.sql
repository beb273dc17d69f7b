-- Generalisation decay and eligibility of every candidate model.
WITH d AS (
  SELECT *, CASE WHEN auc_test IS NULL THEN NULL
                 WHEN auc_train > 0 THEN (auc_train - auc_test) / auc_train * 100e0
                 ELSE 'inf'::DOUBLE END AS decay_percent
  FROM candidate_models)
SELECT candidate_id, run_id, family, auc_train, auc_test, cv_auc, best_iteration, decay_percent,
       coalesce(decay_percent < 10e0, false) AS eligible
FROM d ORDER BY candidate_id
