SELECT loan_id, loans.loan_date, loan_amt,
    amt_owed::DECIMAL(38, 2) + refinance_fee + carried_in_balance + coalesce(refinance_interest, 0) - forwarded_balance
        AS adjusted_owed,
    CASE WHEN write_off_amt IS NOT NULL THEN 1 END AS write_off,
    write_off_amt,
    concat(industries.industry1, ' - ', industry1_division) AS industry1,
    concat(industries.industry2, ' - ', industry2_major_group) AS industry2,
    term_months, credit_band, credit_rank, loan_amt_band, loan_amt_rank, term_band, term_rank,
    month(loans.loan_date)::INT AS month_rank
FROM loans
JOIN loan_effective_terms USING (loan_id)
JOIN accounts USING (account_id)
LEFT JOIN industries ON industries.industry4 = prospect_industry_id
LEFT JOIN write_off_attribution USING (loan_id)
LEFT JOIN credit_score_bands USING (loan_id)
WHERE loans.business_id IS NOT NULL AND prospect_id IS NOT NULL
