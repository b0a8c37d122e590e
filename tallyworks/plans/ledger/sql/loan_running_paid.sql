SELECT loan_id, trans_date, count(*) AS row_count, sum(net) AS day_net,
    sum(sum(net)) OVER by_day AS paid_to_date,
    (trans_date - lag(trans_date) OVER by_day)::INT AS days_since_previous
FROM counted_entries
GROUP BY loan_id, trans_date
WINDOW by_day AS (PARTITION BY loan_id ORDER BY trans_date)
