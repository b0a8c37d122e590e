SELECT loan_id, ledger_paid AS paid_before, paid_to_date FROM active_positions WHERE converted
