SELECT * FROM ledger_entries WHERE bank_date IS NOT NULL OR trans_code NOT IN (4, 15)
