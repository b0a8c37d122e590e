SELECT as_of, loan_id,
    coalesce(sum(net) FILTER (bank_date IS NOT NULL), 0) AS bank_net,
    coalesce(sum(net) FILTER (bank_date IS NULL), 0) AS adjustment_net,
    sum(net) AS paid_to_date,
    min(bank_date) AS first_bank_date
FROM counted_entries JOIN report_dates ON trans_date <= as_of
GROUP BY as_of, loan_id
