WITH in_cents AS (
    SELECT *,
        (beginning_amt_owed::DECIMAL(38, 2) * 100)::HUGEINT AS opening,
        (daily_payment::DECIMAL(38, 2) * 2100)::HUGEINT AS monthly,
        CASE WHEN loan_amt >= 0 AND loan_amt < 850000 THEN floor(loan_amt)::INT // 50000 END AS amount_step
    FROM loans
    WHERE beginning_amt_owed IS NOT NULL
), terms AS (
    SELECT *,
        CASE
            WHEN monthly = 0 OR opening < 0 THEN CASE WHEN isfinite(loan_term) THEN ceil(loan_term)::BIGINT END
            WHEN monthly < 0 THEN opening // monthly
            ELSE (opening + monthly - 1) // monthly
        END::BIGINT AS term_months,
        CASE WHEN term_months >= 0 THEN least(greatest((term_months + 2) // 3, 1), 7) END::INT AS term_rank
    FROM in_cents
)
SELECT loan_id, term_months,
    ['1-3', '4-6', '7-9', '10-12', '13-15', '16-18', '>18'][term_rank] AS term_band,
    term_rank,
    CASE WHEN term_months <> 19 THEN term_band END AS term_band_as_written,
    '$' || amount_step * 50 || '-' || amount_step * 50 + 49 || 'K' AS loan_amt_band,
    17 - amount_step AS loan_amt_rank
FROM terms
