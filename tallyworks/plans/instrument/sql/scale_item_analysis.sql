WITH within_scale AS (
    SELECT *, item_a[1] AS scale FROM survey_item_covariance WHERE item_a[1] = item_b[1]
), sums AS (
    SELECT cohort, own.item_a AS item, scale, own.n, own.mean_a AS mean, own.covariance AS v,
        sum(entry.covariance) FILTER (entry.item_a = own.item_a) AS r,
        CASE WHEN count(entry.covariance) = count(*) THEN sum(entry.covariance) END AS total,
        list(entry) FILTER (own.item_a NOT IN (entry.item_a, entry.item_b)) AS rest
    FROM within_scale AS own JOIN within_scale AS entry USING (cohort, scale)
    WHERE own.item_a = own.item_b
    GROUP BY 1, 2, 3, 4, 5, 6
), without_item AS (
    SELECT *, sqrt(len(rest)) AS k,
        list_sum([e.covariance FOR e IN rest IF e.item_a = e.item_b]) AS rest_trace,
        list_reduce([e.covariance FOR e IN rest], lambda x, y: x + y) AS rest_covariance,
        list_reduce([e.correlation FOR e IN rest], lambda x, y: x + y) AS rest_correlation
    FROM sums
)
SELECT cohort, item, scale, n, mean, sqrt(v) AS sd,
    r / nullif(sqrt(v * total), 0) AS item_total_r,
    (r - v) / nullif(sqrt(v * (total - 2 * r + v)), 0) AS item_rest_r,
    k / (k - 1) * (1 - rest_trace / nullif(rest_covariance, 0)) AS alpha_if_dropped,
    k / (k - 1) * (1 - k / nullif(rest_correlation, 0)) AS std_alpha_if_dropped
FROM without_item
