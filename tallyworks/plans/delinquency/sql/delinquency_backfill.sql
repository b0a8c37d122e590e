-- as of: 2019-08-31, 2019-09-30, 2019-10-31, 2019-11-30, 2019-12-31, 2020-01-31
-- as of: 2020-02-29, 2020-03-31, 2020-04-30, 2020-05-31, 2020-06-30, 2020-07-31
SELECT as_of AS date, loan_id, adjusted_owed, paid_to_date, loan_balance, delinquent_amount, calendar_days,
    delinquency_band
FROM loan_measures
