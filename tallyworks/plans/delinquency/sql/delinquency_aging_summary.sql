SELECT coalesce(delinquency_band, 'unbanded') AS delinquency_band, count(*) AS loan_count,
    sum(loan_balance) AS loan_balance, sum(delinquent_amount) AS delinquent_amount,
    sum(loan_balance)::DOUBLE / sum(sum(loan_balance)) OVER () AS balance_share,
    avg(calendar_days) AS avg_calendar_days
FROM snapshots_by_date
GROUP BY 1
