SELECT loan_id, business_id, loan_rank, forwarded_balance, adjusted_owed, first_transaction, last_transaction
FROM owed_by_date
