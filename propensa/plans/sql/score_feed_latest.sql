-- One current score per period, customer and model.
SELECT p_codmes, key_value, model_id, score_id,
       CASE WHEN isnan(prob) THEN NULL ELSE prob END AS prob, scored_at
FROM (SELECT *, row_number() OVER (PARTITION BY p_codmes, key_value, model_id
                                   ORDER BY scored_at DESC, score_id DESC) AS rn
      FROM model_scores)
WHERE rn = 1
