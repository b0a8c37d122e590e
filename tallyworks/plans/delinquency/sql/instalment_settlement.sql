WITH due_days AS (
    SELECT loan_id, as_of, day AS due_date, adjusted_owed,
        daily_payment::DECIMAL(38, 2) * CASE WHEN weekly THEN 5 ELSE 1 END AS payment,
        row_number() OVER (PARTITION BY loan_id ORDER BY day)::INT AS instalment
    FROM loan_measures JOIN calendar_days ON day BETWEEN start_date AND as_of
    WHERE NOT not_started AND CASE WHEN weekly THEN (day - start_date) % 7 = 0 ELSE is_business_day END
), instalments AS (
    SELECT *, greatest(least(instalment * payment, adjusted_owed), 0) AS total_due,
        total_due - greatest(least((instalment - 1) * payment, adjusted_owed), 0) AS amount_due
    FROM due_days
), statement AS (
    SELECT loan_id, trans_date, sum(sum(net)) OVER (PARTITION BY loan_id ORDER BY trans_date) AS paid
    FROM counted_entries JOIN report_dates ON trans_date <= as_of
    GROUP BY loan_id, trans_date
), compared AS (
    SELECT loan_id, as_of, instalment, due_date, total_due, amount_due, arg_max(paid, trans_date) AS paid_now,
        coalesce(max(trans_date) FILTER (paid < total_due), DATE '-infinity') AS last_short
    FROM instalments JOIN statement USING (loan_id)
    WHERE amount_due > 0
    GROUP BY ALL
), settled AS (
    SELECT *, (SELECT min(trans_date) FROM statement WHERE loan_id = compared.loan_id AND trans_date > last_short)
        AS settled_date
    FROM compared
)
SELECT loan_id, instalment, due_date, amount_due::DECIMAL(38, 2) AS amount_due,
    least(greatest(total_due - paid_now, 0), amount_due::DECIMAL(38, 4))::DECIMAL(38, 4) AS unpaid_amount, settled_date,
    (coalesce(settled_date, as_of) - due_date)::INT AS days_late
FROM settled
