SELECT loan_id, payment_schedule, first_bank_date, start_date, days_passed, weeks_passed FROM loan_measures
