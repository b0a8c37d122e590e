SELECT dimension, segment, count(*) AS loan_count, sum(loan_balance) AS loan_balance,
    count(*) FILTER (calendar_days >= 30) AS late_loans,
    coalesce(sum(loan_balance) FILTER (calendar_days >= 30), 0) AS late_balance,
    late_balance::DOUBLE / sum(loan_balance) AS late_share
FROM snapshots_by_date
UNPIVOT INCLUDE NULLS (segment FOR dimension IN (
    revenue_band, revenue_band_coarse, years_in_business_band, credit_score_band, credit_score2_band,
    app_type, rep_type, payment_schedule
))
GROUP BY dimension, segment
