WITH cells AS (
    SELECT 'applications.' || unnest(['account_id', 'rep_id', 'app_id']) AS name,
        unnest([account_id, rep_id, app_id])::VARCHAR AS key FROM applications
    UNION ALL SELECT 'loans.' || unnest(['account_id', 'app_id', 'loan_id']),
        unnest([account_id, app_id, loan_id])::VARCHAR FROM loans
    UNION ALL SELECT 'accounts.' || unnest(['account_id', 'rep_id', 'industry_id', 'prospect_industry_id']),
        unnest([account_id::VARCHAR, rep_id::VARCHAR, industry_id, prospect_industry_id]) FROM accounts
    UNION ALL SELECT 'credit_reports.' || unnest(['account_id', 'loan_id']),
        unnest([account_id, loan_id])::VARCHAR FROM credit_reports
    UNION ALL SELECT 'offers.app_id', app_id::VARCHAR FROM offers
    UNION ALL SELECT 'representatives.rep_id', rep_id::VARCHAR FROM representatives
    UNION ALL SELECT 'industries.industry4', industry4 FROM industries
), lookups (source, target, target_column) AS (
    VALUES ('applications.account_id', 'accounts', 'account_id'), ('loans.account_id', 'accounts', 'account_id'),
        ('applications.rep_id', 'representatives', 'rep_id'), ('accounts.rep_id', 'representatives', 'rep_id'),
        ('accounts.industry_id', 'industries', 'industry4'),
        ('accounts.prospect_industry_id', 'industries', 'industry4'),
        ('applications.app_id', 'loans', 'app_id'), ('offers.app_id', 'applications', 'app_id'),
        ('applications.account_id', 'credit_reports', 'account_id'), ('loans.loan_id', 'credit_reports', 'loan_id')
), partners AS (
    SELECT name, key, count(*) AS matches FROM cells GROUP BY name, key
)
SELECT source, target, count(cells.name) AS source_rows, count(cells.name) - count(cells.key) AS null_keys,
    count(cells.key) - count(matches) AS unmatched, count(*) FILTER (matches > 1) AS multiplied,
    coalesce(sum(matches), 0)::BIGINT AS joined_rows
FROM lookups
LEFT JOIN cells ON cells.name = source
LEFT JOIN partners ON partners.name = target || '.' || target_column AND partners.key = cells.key
GROUP BY source, target
