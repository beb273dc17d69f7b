-- Each registered model with its training run and what it has scored.
WITH runs AS (
  SELECT run_id, experiment, start_time, tags['champion'] AS champion FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id) AS rn FROM run_history) WHERE rn = 1),
usage AS (
  SELECT model_id, count(DISTINCT p_codmes) AS periods,
         count(DISTINCT (p_codmes, key_value)) AS keys, max(scored_at) AS last_at
  FROM model_scores GROUP BY model_id)
SELECT r.model_id, r.stage, r.family, r.version, runs.experiment, runs.start_time AS run_start,
       runs.champion AS run_champion, CAST(coalesce(u.periods, 0) AS BIGINT) AS scored_periods,
       CAST(coalesce(u.keys, 0) AS BIGINT) AS scored_keys, u.last_at AS last_scored_at
FROM model_registry r LEFT JOIN runs ON runs.run_id = r.run_id
LEFT JOIN usage u ON u.model_id = r.model_id ORDER BY 1
