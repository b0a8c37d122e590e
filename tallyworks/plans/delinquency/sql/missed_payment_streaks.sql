WITH daily AS (
    SELECT loan_id, bank_date AS day, sum(net) AS net FROM ledger_entries GROUP BY loan_id, bank_date
), due AS (
    SELECT loan_id, days_passed, day, coalesce(net, 0) <= 0 AS missed,
        sum((NOT missed)::INT) OVER (PARTITION BY loan_id ORDER BY day DESC) AS later_payments
    FROM loan_measures
    JOIN calendar_days ON is_business_day AND day BETWEEN start_date AND as_of
    LEFT JOIN daily USING (loan_id, day)
    WHERE days_passed > 0
), runs AS (
    SELECT loan_id, days_passed, later_payments, count(*) FILTER (missed) AS days FROM due GROUP BY ALL
)
SELECT loan_id, days_passed, sum(days)::INT AS missed_days, max(days)::INT AS longest_streak,
    coalesce(max(days) FILTER (later_payments = 0), 0)::INT AS current_streak
FROM runs
GROUP BY loan_id, days_passed
