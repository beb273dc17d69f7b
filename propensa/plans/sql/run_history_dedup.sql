-- One row per run (rows sharing a run_id are copies).
SELECT run_id, experiment, start_time, end_time, status, params, metrics, tags, artifacts
FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS rn FROM run_history) WHERE rn = 1
