-- Applications of real businesses since 2018, with their type, sales channel and loan.
SELECT applications.* REPLACE (
        if(applications.app_type IN ('New', 'Resubmitted'), 'New', 'Subsequent') AS app_type,
        loans.loan_id AS loan_id,
        coalesce(bankrupt = 1, false)::INT AS bankrupt
    ),
    if(last_name = 'Outside', 'Outside', 'InHouse') AS rep_type,
    coalesce(app_status IN (5, 8, 11, 24), false)::INT AS approval_count,
    loan_amt, prospect_industry_id
FROM applications
JOIN accounts USING (account_id)
LEFT JOIN representatives ON representatives.rep_id = accounts.rep_id
LEFT JOIN loans ON loans.loan_id = applications.loan_id
WHERE year(application_date) >= 2018 AND upper(business_name) <> 'TEST'
