-- Each application sold by agency staff, once per loan or once without one.
SELECT app_id, loans.loan_id, loan_amt, amt_owed, rep_name, outsourced_group, application_date,
    if(status IN ('Sold', 'Accept', 'Offered', 'Did not sell', 'Customer Reject', 'Close Reject'), 1, 0)
        AS approval_count,
    if(process_stage IN ('Underwritten', 'Deal Made', 'Loan', 'Offered'), 1, 0) AS underwritten
FROM applications JOIN representatives USING (rep_id) LEFT JOIN loans USING (app_id)
WHERE representatives.rep_type = 'Outsouced'
