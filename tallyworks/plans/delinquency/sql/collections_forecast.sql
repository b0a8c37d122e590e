WITH weeks AS (
    SELECT *, unnest(range(14))::INT AS week FROM loan_measures
), ahead AS (
    SELECT loan_id, delinquency_band, week, as_of + 7 * week AS week_ending,
        coalesce(start_date BETWEEN DATE '2011-01-01' AND week_ending, false) AS paying,
        (SELECT count(*) FROM calendar_days WHERE is_business_day AND day BETWEEN start_date AND as_of + 7 * week)
            AS due_days,
        weekly, start_date, daily_payment, scheduled_amount, adjusted_owed, paid_to_date
    FROM weeks
), owing AS (
    SELECT *, CASE WHEN weekly AND start_date >= DATE '2011-01-01' THEN NULL WHEN paying THEN due_days ELSE 0 END AS days,
        CASE
            WHEN loan_id = 27 THEN scheduled_amount + 4500 * week
            WHEN loan_id = 56 THEN 200 * days + 300 * greatest(days - 103, 0)
            WHEN loan_id = 99 THEN 11715 + 700 * (days - 55)
            WHEN NOT paying THEN 0
            ELSE daily_payment::DECIMAL(38, 2) * if(weekly, 5 * ((week_ending - start_date) // 7 + 1), days)
        END AS asked,
        if(asked IS NULL, 0, greatest(least(asked, adjusted_owed) - paid_to_date, 0)) AS unpaid_by_then
    FROM ahead
), weekly_due AS (
    SELECT *, unpaid_by_then - lag(unpaid_by_then) OVER (PARTITION BY loan_id ORDER BY week) AS due FROM owing
)
SELECT week_ending, delinquency_band, sum(due) AS due,
    sum(sum(due)) OVER (PARTITION BY delinquency_band ORDER BY week_ending) AS due_so_far
FROM weekly_due
WHERE week > 0
GROUP BY week_ending, delinquency_band
