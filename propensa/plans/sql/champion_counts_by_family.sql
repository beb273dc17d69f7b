-- How often each family (or none) won a run's champion selection.
WITH d AS (
  SELECT *, CASE WHEN auc_test IS NULL THEN NULL
                 WHEN auc_train > 0 THEN (auc_train - auc_test) / auc_train * 100e0
                 ELSE 'inf'::DOUBLE END AS decay_percent,
            CASE family WHEN 'xgb' THEN 0 WHEN 'lgbm' THEN 1 WHEN 'catb' THEN 2 ELSE 3 END AS pref
  FROM candidate_models),
ok AS (SELECT run_id, family, row_number() OVER (PARTITION BY run_id ORDER BY auc_test DESC, pref) AS rn
       FROM d WHERE decay_percent < 10e0),
runs AS (SELECT DISTINCT run_id FROM candidate_models),
champ AS (SELECT coalesce(ok.family, 'none') AS champion
          FROM runs LEFT JOIN ok ON ok.run_id = runs.run_id AND ok.rn = 1)
SELECT champion, CAST(count(*) AS BIGINT) AS runs FROM champ GROUP BY champion ORDER BY 1
