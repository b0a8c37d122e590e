WITH both_ledgers AS (
    SELECT 'bank_transactions' AS ledger, * FROM bank_transactions
    UNION ALL BY NAME
    SELECT 'adjustments' AS ledger, * FROM adjustments
), counts AS (
    SELECT names.ledger,
        count(entry.ledger) AS "all",
        count(entry.ledger) FILTER (entry.loan_id IS NULL) AS null_loan,
        count(entry.loan_id) FILTER (loans.loan_id IS NULL) AS unknown_loan,
        count(entry.ledger) FILTER (trans_date IS NULL) AS null_date,
        count(*) FILTER (trans_date < loan_date) AS before_loan,
        count(entry.ledger) FILTER (coalesce(amt_paid, amt_charged) IS NULL) AS no_amount,
        count(*) FILTER (least(amt_paid, amt_charged) < 0) AS negative_amount,
        count(*) FILTER (amt_paid % 0.01 <> 0 OR amt_charged % 0.01 <> 0) AS fraction_of_cent,
        count(*) FILTER (posted_at::DATE > trans_date) AS posted_late,
        count(*) - count(DISTINCT entry) AS repeated
    FROM (VALUES ('bank_transactions'), ('adjustments')) AS names (ledger)
    LEFT JOIN both_ledgers AS entry ON entry.ledger = names.ledger
    LEFT JOIN loans ON loans.loan_id = entry.loan_id
    GROUP BY names.ledger
)
UNPIVOT counts ON COLUMNS(* EXCLUDE (ledger)) INTO NAME check_name VALUE row_count
