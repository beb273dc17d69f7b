WITH months AS (
    SELECT p_codmes, key_value, max((target = 1)::INT) AS responded,
           CAST(floor(p_codmes / 100) * 12 + p_codmes % 100 AS INT) AS month
    FROM customer_months
    WHERE p_codmes IS NOT NULL AND NOT isnan(p_codmes)
    GROUP BY p_codmes, key_value
)
SELECT m.p_codmes, m.key_value, count(e.month) AS prior_months,
       CAST(coalesce(sum(e.responded), 0) AS BIGINT) AS prior_responses,
       m.month - max(e.month) AS months_since_seen,
       m.month - max(e.month) FILTER (WHERE e.responded = 1) AS months_since_response
FROM months m
LEFT JOIN months e ON e.key_value = m.key_value AND e.p_codmes < m.p_codmes
GROUP BY m.p_codmes, m.key_value, m.month
