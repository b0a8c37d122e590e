SELECT loan_id, months_elapsed, payments_left, days_left, remaining_term FROM loan_measures
