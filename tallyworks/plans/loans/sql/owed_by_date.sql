-- Every serviced loan on every report date, with its place among its business's loans and what it owes.
SELECT * EXCLUDE (forwarded) REPLACE (
        forwarded AS forwarded_balance,
        CASE WHEN try_cast(first_transaction AS DATE)::VARCHAR = first_transaction AND length(first_transaction) = 10
            THEN first_transaction::DATE END AS first_transaction,
        CASE WHEN try_cast(last_transaction AS DATE)::VARCHAR = last_transaction AND length(last_transaction) = 10
            THEN last_transaction::DATE END AS last_transaction
    ),
    (amt_owed::DECIMAL(38, 2) + refinance_fee + carried_in_balance + refinance_interest - forwarded) AS adjusted_owed
FROM (
    SELECT *,
        CASE WHEN loan_date <= as_of THEN row_number() OVER (
            PARTITION BY as_of, business_id, loan_date <= as_of ORDER BY loan_date DESC, loan_id DESC
        ) END::INT AS loan_rank,
        CASE WHEN loan_rank = 1 THEN 0 ELSE forwarded_balance END::DECIMAL(18, 2) AS forwarded
    FROM (SELECT *, unnest((SELECT list(as_of) FROM report_dates)) AS as_of FROM loans)
    WHERE loan_id NOT IN (1, 34, 57, 312)
)
