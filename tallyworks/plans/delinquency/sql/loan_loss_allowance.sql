-- as of: 2019-08-31, 2019-09-30, 2019-10-31, 2019-11-30, 2019-12-31, 2020-01-31
-- as of: 2020-02-29, 2020-03-31, 2020-04-30, 2020-05-31, 2020-06-30, 2020-07-31, 2020-08-14
WITH RECURSIVE written_off AS (
    SELECT placed.loan_id, min(trans_date) AS since
    FROM write_off_attribution AS placed JOIN adjustments USING (business_id)
    WHERE trans_code = 81
    GROUP BY placed.loan_id
), states AS (
    SELECT as_of, loan_id, loan_balance, since,
        CASE WHEN since <= as_of THEN 'written_off' ELSE coalesce(delinquency_band, 'unbanded') END AS state
    FROM loan_measures LEFT JOIN written_off USING (loan_id)
), moves AS (
    SELECT before.state,
        CASE WHEN before.since <= last_day(before.as_of + 1) THEN 'written_off' ELSE coalesce(after.state, 'closed') END
            AS next_state
    FROM states AS before
    LEFT JOIN states AS after ON after.loan_id = before.loan_id AND after.as_of = last_day(before.as_of + 1)
    WHERE before.as_of < DATE '2020-07-31' AND before.state <> 'written_off'
), shares AS (
    SELECT state, next_state, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
    FROM moves GROUP BY state, next_state
    UNION ALL SELECT 'written_off', 'written_off', 1
), chances AS (
    SELECT 0 AS steps, 'written_off' AS state, 1::DOUBLE AS chance
    UNION ALL
    SELECT steps + 1, shares.state, sum(share * chance)
    FROM shares JOIN chances ON chances.state = next_state
    WHERE steps < 12
    GROUP BY steps, shares.state
)
SELECT loan_id, state, loan_balance, (SELECT count(*) FROM moves WHERE moves.state = states.state) AS observed_moves,
    coalesce(chance, 0) AS write_off_probability, write_off_probability * loan_balance AS expected_loss
FROM states LEFT JOIN (SELECT * FROM chances WHERE steps = 12) USING (state)
WHERE as_of = DATE '2020-08-14'
