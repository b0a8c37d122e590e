WITH days AS (
    SELECT unnest(generate_series(DATE '2009-01-01', DATE '2021-12-31', INTERVAL 1 DAY))::DATE AS day
), marked AS (
    SELECT day, isodow(day)::INT AS days_into_week, strftime(day, '%m-%d') AS month_day,
        -- A Friday also stands for the Saturday after it, and a Monday for the Sunday before it.
        CASE days_into_week WHEN 1 THEN [day - 1, day] WHEN 5 THEN [day, day + 1] ELSE [day] END AS stands_for,
        days_into_week <= 5 AND list_bool_or([
            strftime(d, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25') OR d = DATE '2021-06-19' FOR d IN stands_for
        ])
        OR days_into_week = 1 AND (
            month_day BETWEEN '01-15' AND '01-21' OR month_day BETWEEN '02-15' AND '02-21'
            OR month_day BETWEEN '05-25' AND '05-31' OR month_day BETWEEN '09-01' AND '09-07'
            OR month_day BETWEEN '10-08' AND '10-14'
        )
        OR days_into_week = 4 AND month_day BETWEEN '11-22' AND '11-28' AS is_holiday
    FROM days
)
SELECT day, is_holiday, days_into_week <= 5 AND NOT is_holiday AS is_business_day,
    sum(is_business_day::INT) OVER (ORDER BY day)::INT AS business_day_number,
    days_into_week,
    [day - back FOR back IN [1, 2, 3, 4] IF isodow(day - back) <= 5][2] AS analysis_date,
    date_trunc('month', day)::DATE AS historical_date
FROM marked
