SELECT application_date::DATE AS day, industry2, count(*) AS app_count,
    count(*) FILTER (app_status IN (5, 8, 11, 24)) AS approved
FROM applications JOIN accounts USING (account_id) JOIN industries ON industry4 = industry_id
WHERE year(application_date) >= 2018
GROUP BY day, industry2
