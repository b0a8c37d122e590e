-- The dated rows of both ledgers that name a loan. Only bank rows have a bank_date.
SELECT loan_id, trans_date, posted_at, trans_code, bank_date, coalesce(amt_paid, 0) - coalesce(amt_charged, 0) AS net
FROM (SELECT *, trans_date AS bank_date FROM bank_transactions UNION ALL BY NAME SELECT * FROM adjustments)
WHERE loan_id IS NOT NULL AND trans_date IS NOT NULL
