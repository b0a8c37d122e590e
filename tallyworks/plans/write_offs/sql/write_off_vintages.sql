WITH businesses AS (
    SELECT business_id, date_trunc('month', max(loan_date))::DATE AS vintage FROM loans GROUP BY business_id
), lending AS (
    SELECT date_trunc('month', loan_date)::DATE AS vintage, sum(coalesce(loan_amt, 0)) AS lent FROM loans GROUP BY 1
), losses AS (
    SELECT vintage, date_diff('month', vintage, trans_date)::INT AS age_months, sum(round(amt_paid, 2)) AS write_off_amt
    FROM adjustments JOIN businesses USING (business_id)
    WHERE trans_code = 81 AND trans_date IS NOT NULL AND amt_paid IS NOT NULL
    GROUP BY 1, 2
)
SELECT losses.*, sum(write_off_amt) OVER (PARTITION BY vintage ORDER BY age_months) AS cumulative_amt, lent,
    cumulative_amt::DOUBLE / nullif(lent, 0) AS loss_rate
FROM losses JOIN lending USING (vintage)
