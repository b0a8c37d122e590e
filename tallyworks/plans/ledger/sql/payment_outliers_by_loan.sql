WITH sorted AS (
    SELECT loan_id, count(*) AS n, list((amt_paid * 10000)::HUGEINT ORDER BY amt_paid) AS amounts
    FROM bank_transactions
    WHERE loan_id IS NOT NULL AND amt_paid > 0
    GROUP BY loan_id
), doubled AS (
    SELECT *, (n + 3) // 2 AS twice_depth,
        amounts[twice_depth // 2] + amounts[(twice_depth + 1) // 2] AS twice_lower,
        amounts[-(twice_depth // 2)] + amounts[-((twice_depth + 1) // 2)] AS twice_upper
    FROM sorted
)
SELECT loan_id, n,
    twice_lower / 20000 AS lower_hinge,
    (amounts[(n + 1) // 2] + amounts[n // 2 + 1]) / 20000 AS median,
    twice_upper / 20000 AS upper_hinge,
    len([a FOR a IN amounts IF 4 * a < 5 * twice_lower - 3 * twice_upper]) AS low_outliers,
    len([a FOR a IN amounts IF 4 * a > 5 * twice_upper - 3 * twice_lower]) AS high_outliers
FROM doubled
