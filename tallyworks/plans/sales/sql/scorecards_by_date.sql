-- The scorecard of the extract day, which has no upper bound, and that of each month start before it.
WITH windows AS (
    SELECT unnest(generate_series(DATE '2018-01-01', DATE '2020-08-01', INTERVAL 1 MONTH))::DATE AS date,
        false AS current
    UNION ALL SELECT DATE '2020-08-18', true
)
SELECT date, current, rep_name, count(*) AS app_count, sum(approval_count)::BIGINT AS approvals,
    ((1000 * approvals // app_count + 5) // 10 * 0.01)::DECIMAL(3, 2) AS approval_rate,
    sum(loan_amt) AS funded_amt,
    (funded_amt * 100)::HUGEINT / (100 * count(loan_amt)) AS avg_loan,
    ((funded_amt * 100)::HUGEINT // (100 * app_count))::BIGINT AS funded_per_app
FROM sales_entries JOIN windows ON application_date >= date - 90 AND (current OR application_date < date)
GROUP BY date, current, rep_name
