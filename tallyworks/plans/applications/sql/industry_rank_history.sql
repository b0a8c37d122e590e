WITH ranked AS (
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY app_count DESC, industry2 NULLS LAST)::INT AS place,
        industry2, app_count
    FROM industry_daily_counts
    QUALIFY place <= 10
)
SELECT ranked.*, before.place AS previous_place
FROM ranked
LEFT JOIN ranked AS before ON before.day = ranked.day - 1 AND before.industry2 IS NOT DISTINCT FROM ranked.industry2
