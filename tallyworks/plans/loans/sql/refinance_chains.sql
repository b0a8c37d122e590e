WITH links AS (
    SELECT *,
        CASE WHEN carried_in_balance > 0 THEN lag(loan_id) OVER history END AS previous_loan_id,
        CASE WHEN carried_in_balance > 0 THEN lag(forwarded_balance) OVER history END AS handed_over
    FROM loans
    WHERE business_id IS NOT NULL AND loan_date IS NOT NULL
    WINDOW history AS (PARTITION BY business_id ORDER BY loan_date, loan_id)
), numbered AS (
    SELECT *, sum((previous_loan_id IS NULL)::INT) OVER (PARTITION BY business_id ORDER BY loan_date, loan_id) AS run
    FROM links
)
SELECT loan_id, business_id, previous_loan_id,
    first_value(loan_id) OVER so_far AS root_loan_id,
    (row_number() OVER so_far - 1)::INT AS depth,
    sum(coalesce(loan_amt, 0)) OVER so_far AS chain_lent,
    carried_in_balance::DECIMAL(38, 2) - handed_over AS balance_gap
FROM numbered
WINDOW so_far AS (PARTITION BY business_id, run ORDER BY loan_date, loan_id)
