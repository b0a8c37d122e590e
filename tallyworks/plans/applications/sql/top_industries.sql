SELECT period, row_number() OVER (PARTITION BY period ORDER BY app_count DESC, industry2 NULLS LAST)::INT AS place,
    industry2, app_count
FROM (
    SELECT 'overall' AS period, industry2, sum(app_count)::BIGINT AS app_count FROM industry_daily_counts GROUP BY ALL
    UNION ALL
    SELECT 'last_day', industry2, app_count FROM industry_daily_counts WHERE day = DATE '2020-08-17'
)
QUALIFY place <= 10
