WITH recounted AS (
    SELECT as_of, loan_id, sum(net) AS recounted_paid
    FROM ledger_entries JOIN report_dates ON trans_date <= as_of
    WHERE bank_date IS NOT NULL OR trans_code NOT IN (34, 91, 97)
    GROUP BY as_of, loan_id
)
SELECT owed.*, first_bank_date,
    coalesce(paid.paid_to_date, 0) AS ledger_paid,
    adjusted_owed - ledger_paid AS loan_balance,
    conversions.loan_id IS NOT NULL AS converted,
    coalesce(CASE WHEN converted THEN recounted_paid END, ledger_paid) AS paid_to_date
FROM owed_by_date AS owed
LEFT JOIN paid_by_date AS paid USING (as_of, loan_id)
LEFT JOIN recounted USING (as_of, loan_id)
LEFT JOIN (SELECT DISTINCT loan_id FROM adjustments WHERE trans_code = 34) AS conversions USING (loan_id)
