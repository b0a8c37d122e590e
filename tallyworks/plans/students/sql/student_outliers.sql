WITH answers AS (
    SELECT variable, response_id, value FROM student_scores UNPIVOT (value FOR variable IN (credits, pi_sum))
), sorted AS (
    SELECT variable, list(value::DOUBLE ORDER BY value) AS ascending, floor((count(*) + 3) / 2) / 2 AS depth
    FROM answers
    GROUP BY variable
), hinges AS (
    SELECT variable,
        (ascending[floor(depth)::INT] + ascending[ceil(depth)::INT]) / 2 AS low,
        (ascending[-floor(depth)::INT] + ascending[-ceil(depth)::INT]) / 2 AS high
    FROM sorted
)
SELECT answers.*, low - 1.5 * (high - low) AS lower_fence, high + 1.5 * (high - low) AS upper_fence
FROM answers JOIN hinges USING (variable)
WHERE value NOT BETWEEN lower_fence AND upper_fence
