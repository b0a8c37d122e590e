-- Every delinquency measure of every active loan on every report date. Exact quotients use whole ten-thousandths.
WITH counted AS (
    SELECT *,
        (SELECT count(*) FROM calendar_days WHERE is_business_day AND day BETWEEN first_bank_date AND as_of)
            AS open_days
    FROM active_positions
), periods AS (
    SELECT * REPLACE (lower(payment_schedule) AS payment_schedule),
        coalesce(lower(payment_schedule) = 'weekly', false) AS weekly,
        coalesce(first_bank_date, first_transaction) AS start_date,
        first_bank_date IS NULL OR first_bank_date < DATE '2011-01-01' AS not_started,
        CASE WHEN not_started THEN 0 WHEN NOT weekly THEN open_days END::INT AS days_passed,
        CASE WHEN not_started THEN 0 WHEN weekly THEN (as_of - first_bank_date) // 7 + 1 END::INT AS weeks_passed
    FROM counted
), amounts AS (
    SELECT *, loan_id IN (27, 56, 99) AS overridden,
        CASE
            WHEN loan_id = 27 THEN 50600 + 4500 * len(generate_series(DATE '2020-07-15', as_of, INTERVAL 7 DAY))
            WHEN loan_id = 56 THEN 200 * days_passed + 300 * greatest(days_passed - 103, 0)
            WHEN loan_id = 99 THEN 11715 + 700 * (days_passed - 55)
            ELSE daily_payment::DECIMAL(38, 2) * CASE WHEN weekly THEN 5 * weeks_passed ELSE days_passed END
        END::DECIMAL(38, 2) AS scheduled_amount,
        CASE WHEN scheduled_amount IS NOT NULL THEN least(scheduled_amount, adjusted_owed) END AS expected_amount,
        coalesce(expected_amount, adjusted_owed) - paid_to_date AS signed_amount,
        greatest(signed_amount, 0) AS delinquent_amount
    FROM periods
), units AS (
    SELECT *,
        (delinquent_amount * 10000)::HUGEINT AS behind,
        ((adjusted_owed - paid_to_date) * 10000)::HUGEINT AS unpaid,
        (daily_payment::DECIMAL(38, 2) * 10000)::HUGEINT AS payment,
        (2880 * behind + payment) // (2 * payment) AS half_up,
        (half_up - ((2880 * behind + payment) % (4 * payment) = 2 * payment)::INT)::BIGINT AS minutes_behind
    FROM amounts
), aged AS (
    SELECT *,
        behind / payment AS delinquent_payments,
        -- Where the arrears began, in Monday-to-Friday minutes from the start of the as-of date's week.
        1440 * least(isodow(as_of) - 1, 5) - minutes_behind AS began,
        CASE
            WHEN minutes_behind = 1 THEN NULL
            WHEN behind * 1000 < payment THEN 0
            WHEN behind <= isodow(as_of) * payment THEN delinquent_payments
            ELSE (1440 * (isodow(as_of) - 1) - began - 2880 * floor(began / 7200)) / 1440
        END AS calendar_days,
        delinquent_payments + 2 * (behind // (5 * payment)) AS quick_days,
        ['0-3', '4-14', '15-29', '30-59', '60-89', '90-119', '120-149', '150-179', '180+'] AS labels,
        [4, 15, 30, 60, 90, 120, 150, 180] AS edges
    FROM units
)
SELECT *,
    CASE WHEN calendar_days IS NOT NULL THEN labels[1 + len([e FOR e IN edges IF e <= calendar_days])] END
        AS delinquency_band,
    labels[1 + len([e FOR e IN edges IF e <= quick_days])] AS quick_band,
    coalesce(days_passed, weeks_passed) AS expected_payments,
    paid_to_date::DOUBLE / daily_payment / CASE WHEN weekly THEN 5 ELSE 1 END AS paid_payments,
    (as_of - loan_date) / 30.436875::DOUBLE AS months_elapsed,
    unpaid / payment AS payments_left,
    payments_left + CASE WHEN unpaid >= 5 * payment THEN 2 * (unpaid // (5 * payment)) ELSE 0 END AS days_left,
    CASE WHEN isnan(loan_term) THEN NULL WHEN loan_term < months_elapsed THEN days_left / 30
        ELSE loan_term - months_elapsed END AS remaining_term
FROM aged
