SELECT application_date::DATE AS day, app_type, rep_type, count(*) AS app_count,
    sum(approval_count)::BIGINT AS approved, sum(bankrupt)::BIGINT AS bankrupt, count(loan_id) AS funded,
    coalesce(sum(loan_amt), 0) AS funded_amt, avg(approval_count) AS approval_rate
FROM reported_applications
GROUP BY day, app_type, rep_type
