SELECT loan_id, business_id, daily_payment, adjusted_owed, ledger_paid AS paid_to_date, loan_balance
FROM active_positions
