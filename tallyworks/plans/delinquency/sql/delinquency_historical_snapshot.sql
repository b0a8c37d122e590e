-- as of: 2020-06-30, 2020-08-14
SELECT * REPLACE (CASE date WHEN DATE '2020-06-30' THEN DATE '2020-07-01' ELSE DATE '2020-08-01' END AS date)
FROM snapshots_by_date
