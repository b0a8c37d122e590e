SELECT * FROM loan_positions WHERE loan_date <= as_of AND daily_payment > 1 AND loan_balance > 1
