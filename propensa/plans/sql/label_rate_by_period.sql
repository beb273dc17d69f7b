-- Rows, positives and positive rate of the label per month.
SELECT p_codmes, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE target = 1) AS BIGINT) AS positives,
       count(*) FILTER (WHERE target = 1) / count(*) AS positive_rate
FROM customer_months GROUP BY p_codmes ORDER BY p_codmes
