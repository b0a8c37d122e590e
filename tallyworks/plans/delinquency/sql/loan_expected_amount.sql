SELECT loan_id, overridden, scheduled_amount, expected_amount FROM loan_measures
