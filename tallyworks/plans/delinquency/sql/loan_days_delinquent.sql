SELECT loan_id, minutes_behind, calendar_days, delinquency_band FROM loan_measures
