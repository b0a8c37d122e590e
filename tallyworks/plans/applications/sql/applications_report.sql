SELECT concat(industries.industry2, ' - ', industry2_major_group) AS industry2,
    (overall.place IS NOT NULL)::INT AS top10_industry_overall,
    (last_day.place IS NOT NULL)::INT AS top10_industry_last_day,
    0 AS top5_industry, app_id,
    CASE WHEN years_in_business <= 400 THEN years_in_business END AS years_in_business,
    annual_revenue, app_type, rep_type, avg_credit_score, approval_count, reported.loan_id, loan_amt, application_date,
    (application_date::DATE = (SELECT max(application_date)::DATE FROM applications))::INT AS is_today,
    bankrupt, process_id
FROM reported_applications AS reported
LEFT JOIN credit_score_bands USING (account_id)
LEFT JOIN industries ON industry4 = prospect_industry_id
LEFT JOIN top_industries AS overall ON overall.period = 'overall' AND overall.industry2 = industries.industry2
LEFT JOIN top_industries AS last_day ON last_day.period = 'last_day' AND last_day.industry2 = industries.industry2
