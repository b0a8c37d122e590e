SELECT loan_id,
    CASE
        WHEN annual_revenue IS NULL THEN 'No Rev Info'
        WHEN annual_revenue >= 10000000 THEN '>=10M'
        WHEN annual_revenue >= 5000000 THEN '5-10M'
        WHEN annual_revenue >= 2000000 THEN '2-5M'
        WHEN annual_revenue >= 1000000 THEN '1-2M'
        WHEN annual_revenue >= 500000 THEN '500-999K'
        WHEN annual_revenue >= 200000 THEN '200-499K'
        WHEN annual_revenue >= 175000 THEN '175-199K'
        WHEN annual_revenue >= 120000 THEN '120-174K'
        ELSE '0-119K'
    END AS revenue_band,
    CASE
        WHEN annual_revenue IS NULL THEN 'No Rev Info'
        WHEN annual_revenue >= 200000 THEN '200K+'
        WHEN annual_revenue >= 175000 THEN '175-199K'
        ELSE '0-174K'
    END AS revenue_band_coarse,
    CASE
        WHEN years IS NULL OR isnan(years) THEN 'No Info'
        WHEN years >= 100 THEN '100+'
        WHEN years >= 50 THEN '50-99'
        WHEN years >= 10 THEN format('{}-{}', years::INT // 5 * 5, years::INT // 5 * 5 + 4)
        ELSE greatest(years, 0)::INT::VARCHAR
    END AS years_in_business_band,
    CASE WHEN first_low BETWEEN 400 AND 850 THEN format('{}-{}', first_low, first_low + 49) END AS credit_score_band,
    CASE WHEN second_low BETWEEN 400 AND 850 THEN format('{}-{}', second_low, second_low + 49) END AS credit_score2_band
FROM (
    SELECT *, ceil(years_in_business) AS years, credit_score // 50 * 50 AS first_low,
        credit_score2 // 50 * 50 AS second_low
    FROM loans
)
