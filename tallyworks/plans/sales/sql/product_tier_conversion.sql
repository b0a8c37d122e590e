SELECT standardized_product_tier, offer_band, count(*) AS app_count, count(any_loan) AS funded_apps,
    funded_apps / app_count AS conversion_rate, sum(offer_amt) AS offered_amt, coalesce(sum(lent), 0) AS funded_amt
FROM (
    SELECT app_id, standardized_product_tier, offer_band, offer_amt, max(loan_id) AS any_loan, sum(loan_amt) AS lent
    FROM sales_rep_report
    WHERE offer_amt IS NOT NULL
    GROUP BY ALL
)
GROUP BY standardized_product_tier, offer_band
