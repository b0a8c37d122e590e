WITH totals AS (
    SELECT business_id, sum(round(amt_paid, 2)) AS write_off_amt FROM adjustments WHERE trans_code = 81 GROUP BY ALL
), latest AS (
    SELECT * FROM loans QUALIFY loan_date = max(loan_date) OVER (PARTITION BY business_id)
)
SELECT loan_id, business_id, loan_date, write_off_amt, count(*) OVER (PARTITION BY business_id) AS tied_loans
FROM latest JOIN totals USING (business_id)
WHERE write_off_amt <> 0
