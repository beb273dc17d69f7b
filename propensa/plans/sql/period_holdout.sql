-- Every customer row flagged when it belongs to 201912.
SELECT p_codmes, key_value, fec_carga, coalesce(p_codmes = 201912, false) AS holdout
FROM customer_months
