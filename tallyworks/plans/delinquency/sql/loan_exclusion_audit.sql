SELECT loan_id,
    CASE
        WHEN loan_id IN (1, 34, 57, 312) THEN 'excluded_id'
        WHEN loans.loan_date IS NULL THEN 'no_date'
        WHEN loans.loan_date > as_of THEN 'not_started'
        WHEN coalesce(loans.daily_payment, 0) <= 1 THEN 'no_payment'
        WHEN adjusted_owed IS NULL THEN 'owed_unknown'
        WHEN position.loan_balance < 0 THEN 'overpaid'
        ELSE 'paid_off'
    END AS reason,
    CASE WHEN reason IN ('overpaid', 'paid_off') THEN position.loan_balance END AS loan_balance
FROM loans
LEFT JOIN loan_positions AS position USING (loan_id)
ANTI JOIN active_positions USING (loan_id)
