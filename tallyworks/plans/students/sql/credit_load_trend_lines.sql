SELECT *, intercept + slope * x_min AS y_at_min, intercept + slope * x_max AS y_at_max
FROM (
    SELECT
        CASE
            WHEN credits < 4 OR credits = 17 OR credits > 20 THEN 'NA'
            WHEN credits < 10 THEN 'very low credits'
            WHEN credits < 15 THEN 'low credits'
            WHEN credits < 17 THEN 'medium credits'
            ELSE 'high credits'
        END AS load_band,
        count(*) AS n,
        covar_pop(phq9_sum, pi_sum) / nullif(var_pop(pi_sum), 0) AS slope,
        avg(phq9_sum) - slope * avg(pi_sum) AS intercept,
        min(pi_sum) AS x_min, max(pi_sum) AS x_max
    FROM student_scores
    WHERE credits IS NOT NULL AND pi_sum IS NOT NULL AND phq9_sum IS NOT NULL
    GROUP BY load_band
)
