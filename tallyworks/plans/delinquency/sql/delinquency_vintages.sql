-- as of: 2019-08-31, 2019-09-30, 2019-10-31, 2019-11-30, 2019-12-31, 2020-01-31
-- as of: 2020-02-29, 2020-03-31, 2020-04-30, 2020-05-31, 2020-06-30, 2020-07-31
SELECT date_trunc('month', loan_date)::DATE AS vintage, date_diff('month', loan_date, as_of)::INT AS age_months,
    count(*) AS loan_count, sum(loan_balance) AS loan_balance,
    count(*) FILTER (calendar_days >= 30) AS late_loans,
    coalesce(sum(loan_balance) FILTER (calendar_days >= 30), 0) AS late_balance,
    late_balance::DOUBLE / sum(loan_balance) AS late_share
FROM loan_measures
GROUP BY 1, 2
