SELECT business_id, loan_id, trans_code, coalesce(amt_paid, 0) AS amt_paid, coalesce(amt_charged, 0) AS amt_charged,
    dense_rank() OVER (PARTITION BY business_id ORDER BY loan_id DESC NULLS LAST)::INT AS loan_rank
FROM adjustments JOIN report_dates ON trans_date <= as_of
WHERE trans_code NOT IN (4, 15)
