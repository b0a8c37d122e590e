SELECT
    CASE
        WHEN loan_id IS NULL THEN 'null_loan'
        WHEN loan_id NOT IN (SELECT loan_id FROM loans) THEN 'unknown_loan'
        WHEN trans_date IS NULL THEN 'null_date'
        ELSE 'accepted'
    END AS outcome,
    date_trunc('month', posted_at)::DATE AS posted_month,
    count(*) AS row_count,
    coalesce(sum(amt_paid), 0) - coalesce(sum(amt_charged), 0) AS net_amount
FROM bank_transactions
GROUP BY 1, 2
