SELECT variable, count(value) AS n, count(response_id) - count(value) AS missing, avg(value) AS mean,
    min(value)::DOUBLE AS minimum,
    quantile_cont(value::DOUBLE, 0.25) AS q1, quantile_cont(value::DOUBLE, 0.5) AS median,
    quantile_cont(value::DOUBLE, 0.75) AS q3, max(value)::DOUBLE AS maximum
FROM (VALUES ('credits'), ('pi_sum'), ('phq9_sum')) AS variables (variable)
LEFT JOIN (
    SELECT * FROM student_scores UNPIVOT INCLUDE NULLS (value FOR variable IN (credits, pi_sum, phq9_sum))
) USING (variable)
GROUP BY variable
