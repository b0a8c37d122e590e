SELECT date, current, board,
    row_number() OVER (PARTITION BY date, board ORDER BY metric DESC, rep_name NULLS LAST)::INT AS place,
    rep_name, metric
FROM (
    SELECT date, current, rep_name, unnest(['funded_per_app', 'avg_loan', 'approval_rate', 'app_count']) AS board,
        unnest([funded_per_app::DOUBLE, avg_loan, approval_rate::DOUBLE, app_count::DOUBLE]) AS metric
    FROM scorecards_by_date
)
WHERE metric IS NOT NULL
QUALIFY place <= 10
