SELECT loan_id, adjusted_owed, paid_to_date, expected_amount, signed_amount, delinquent_amount, delinquent_payments,
    expected_payments, paid_payments
FROM loan_measures
