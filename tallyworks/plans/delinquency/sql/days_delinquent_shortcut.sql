SELECT loan_id, quick_days, quick_band, quick_days - calendar_days AS error_days,
    coalesce(quick_band = delinquency_band, false) AS same_band
FROM loan_measures
