-- as of: 2019-08-31, 2019-09-30, 2019-10-31, 2019-11-30, 2019-12-31, 2020-01-31
-- as of: 2020-02-29, 2020-03-31, 2020-04-30, 2020-05-31, 2020-06-30, 2020-07-31
SELECT as_of AS date, loan_id,
    count(*) FILTER (posted_at::DATE > as_of) AS late_rows,
    coalesce(sum(net) FILTER (posted_at::DATE <= as_of), 0) AS paid_as_known,
    sum(net) AS paid_restated,
    paid_restated - paid_as_known AS difference
FROM counted_entries JOIN report_dates ON trans_date <= as_of
GROUP BY as_of, loan_id
HAVING late_rows > 0
