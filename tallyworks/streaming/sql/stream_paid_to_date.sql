SELECT loan_id, count(*) AS row_count, sum(net) AS paid_to_date,
    min(bank_date) AS first_bank_date, max(bank_date) AS last_bank_date
FROM counted_entries
GROUP BY loan_id
