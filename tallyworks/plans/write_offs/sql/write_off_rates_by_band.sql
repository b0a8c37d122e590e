SELECT dimension, segment, count(*) AS loan_count, count(write_off) AS written_off,
    written_off / loan_count AS write_off_rate,
    coalesce(sum(loan_amt), 0) AS lent, coalesce(sum(loan_amt) FILTER (write_off = 1), 0) AS lent_written_off
FROM (
    SELECT DISTINCT dimension, segment, loan_id, loan_amt, write_off
    FROM (SELECT * REPLACE (month_rank::VARCHAR AS month_rank) FROM write_off_report)
    UNPIVOT INCLUDE NULLS (segment FOR dimension IN (credit_band, loan_amt_band, term_band, industry1, month_rank))
)
GROUP BY dimension, segment
