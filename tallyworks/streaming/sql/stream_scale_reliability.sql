WITH people AS (
    SELECT cohort, item[1] AS scale, respondent_id, count(answer) = count(*) AS finished FROM item_answers GROUP BY ALL
), counts AS (
    SELECT cohort, scale, count(*) AS respondents, count(*) FILTER (finished) AS complete FROM people GROUP BY ALL
), matrices AS (
    SELECT cohort, item_a[1] AS scale, sqrt(count(*)) AS k, sum(covariance) FILTER (item_a = item_b) AS trace,
        if(count(covariance) = count(*), sum(covariance), NULL) AS covariances,
        if(count(correlation) = count(*), sum(correlation), NULL) AS correlations
    FROM survey_item_covariance
    WHERE item_a[1] = item_b[1]
    GROUP BY 1, 2
)
SELECT counts.*, k / (k - 1) * (1 - trace / nullif(covariances, 0)) AS raw_alpha,
    k / (k - 1) * (1 - k / nullif(correlations, 0)) AS std_alpha
FROM counts JOIN matrices USING (cohort, scale)
