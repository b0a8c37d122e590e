SELECT calendar_days.*, count(trans_date) AS bank_rows
FROM calendar_days LEFT JOIN bank_transactions ON trans_date = day
GROUP BY ALL
