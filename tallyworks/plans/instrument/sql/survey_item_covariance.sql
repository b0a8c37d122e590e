SELECT cohort, item_a, item_b, count(a) AS n, avg(a) AS mean_a, avg(b) AS mean_b, covar_samp(a, b) AS covariance,
    covar_samp(a, b) / nullif(stddev_samp(a) * stddev_samp(b), 0) AS correlation
FROM (
    SELECT one.cohort, one.item AS item_a, other.item AS item_b,
        if(other.answer IS NULL, NULL, one.answer) AS a, if(one.answer IS NULL, NULL, other.answer) AS b
    FROM item_answers AS one JOIN item_answers AS other USING (respondent_id)
)
GROUP BY cohort, item_a, item_b
