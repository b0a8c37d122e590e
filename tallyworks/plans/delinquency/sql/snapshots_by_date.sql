SELECT loan_id, business_id, loan_date, first_transaction, first_bank_date, loan_amt,
    nullif(loan_term, 'NaN'::DOUBLE) AS loan_term,
    amt_owed, carried_in_balance, refinance_fee, forwarded_balance, adjusted_owed, paid_to_date, loan_balance,
    daily_payment, days_passed, weeks_passed, expected_amount, delinquent_amount, calendar_days, delinquent_payments,
    payment_schedule, delinquency_band, bands.* EXCLUDE (loan_id), credit_score, credit_score2,
    nullif(years_in_business, 'NaN'::DOUBLE) AS years_in_business,
    annual_revenue, app_type, industry1, industry2, industry3, industry4, rep_type, as_of AS date,
    remaining_term, expected_payments, paid_payments
FROM loan_measures JOIN loan_risk_bands AS bands USING (loan_id)
