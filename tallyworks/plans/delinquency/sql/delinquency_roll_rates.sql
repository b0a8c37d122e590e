-- as of: 2019-08-31, 2019-09-30, 2019-10-31, 2019-11-30, 2019-12-31, 2020-01-31
-- as of: 2020-02-29, 2020-03-31, 2020-04-30, 2020-05-31, 2020-06-30, 2020-07-31
WITH banded AS (
    SELECT as_of, loan_id, coalesce(delinquency_band, 'unbanded') AS band, loan_balance FROM loan_measures
)
SELECT before.as_of AS from_date, before.band AS from_band, coalesce(after.band, 'closed') AS to_band,
    count(*) AS loan_count, sum(before.loan_balance) AS loan_balance,
    count(*) / sum(count(*)) OVER (PARTITION BY before.as_of, before.band) AS roll_rate
FROM banded AS before
LEFT JOIN banded AS after ON after.loan_id = before.loan_id AND after.as_of = last_day(before.as_of + 1)
WHERE before.as_of < (SELECT max(as_of) FROM report_dates)
GROUP BY before.as_of, before.band, after.band
