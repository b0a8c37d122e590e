SELECT depth::INT AS depth,
    CASE WHEN depth >= 1 THEN industry1 END AS industry1, CASE WHEN depth >= 2 THEN industry2 END AS industry2,
    CASE WHEN depth >= 3 THEN industry3 END AS industry3, CASE WHEN depth >= 4 THEN industry4 END AS industry4,
    count(*) AS loan_count, count(DISTINCT business_id) AS business_count,
    sum(loan_balance) AS loan_balance, sum(delinquent_amount) AS delinquent_amount
FROM (SELECT *, unnest(range(5)) AS depth FROM snapshots_by_date)
GROUP BY 1, 2, 3, 4, 5
