WITH ranked AS (
    SELECT *, ['0-99K', '100-199K', '200-349K', '350K+'] AS sizes,
        1 + (loan_amt >= 100000)::INT + (loan_amt >= 200000)::INT + (loan_amt >= 350000)::INT AS loan_rank,
        1 + (offer_amt >= 100000)::INT + (offer_amt >= 200000)::INT + (offer_amt >= 350000)::INT AS offer_rank,
        (SELECT list(board) FROM rep_leaderboards AS leader WHERE leader.rep_name = entry.rep_name) AS boards
    FROM sales_entries AS entry LEFT JOIN offer_summary USING (app_id)
)
SELECT app_id, approval_count, loan_id, loan_amt, amt_owed, rep_name, outsourced_group, application_date, offer_amt,
    sizes[loan_rank] AS loan_band, loan_rank, sizes[offer_rank] AS offer_band, offer_rank,
    standardized_product_tier, underwritten,
    if(list_contains(boards, 'funded_per_app'), 1, NULL) AS top10_funded_per_app,
    if(list_contains(boards, 'avg_loan'), 1, NULL) AS top10_avg_loan,
    if(list_contains(boards, 'approval_rate'), 1, NULL) AS top10_approval_rate,
    if(list_contains(boards, 'app_count'), 1, NULL) AS top10_app_count
FROM ranked
