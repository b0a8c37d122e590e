SELECT account_id, loan_id, score AS avg_credit_score,
    low || '-' || low + 49 AS credit_band,
    low // 50 - 7 AS credit_rank,
    shifted_low || '-' || shifted_low + 49 AS credit_band_as_written
FROM (
    SELECT *, trunc(list_avg([credit_score, credit_score2]))::INT AS score,
        CASE WHEN score BETWEEN 400 AND 899 THEN score // 50 * 50 END AS low,
        CASE WHEN score <= 850 THEN greatest((score + 49) // 50 * 50, 400) END AS shifted_low
    FROM credit_reports
)
