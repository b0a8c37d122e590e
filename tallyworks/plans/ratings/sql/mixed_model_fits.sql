-- With complete participants the likelihood has a closed form. Residuals split into three strata, whose mean squares
-- must not rise from participant to drink to light; neighbours that would are pooled.
WITH complete AS (
    SELECT * FROM ratings_long QUALIFY count(score) OVER (PARTITION BY participant) = 8
), fitted AS (
    SELECT *, avg(score) OVER () AS overall, avg(score) OVER (PARTITION BY drink) AS by_drink,
        avg(score) OVER (PARTITION BY lights) AS by_lights, avg(score) OVER (PARTITION BY groups) AS by_cell
    FROM complete
), residuals AS (
    SELECT participant, drink,
        unnest(['mean', 'drink', 'additive', 'interaction']) AS model, unnest([5, 8, 9, 12]) AS df,
        score - unnest([overall, by_drink, by_drink + by_lights - overall, by_cell]) AS residual
    FROM fitted
), nested AS (
    SELECT *, avg(residual) OVER (PARTITION BY model, participant) AS of_participant,
        avg(residual) OVER (PARTITION BY model, participant, drink) AS of_drink
    FROM residuals
), strata AS (
    SELECT model, df, count(*) AS n, 8 * avg(of_participant ** 2) AS top,
        8 / 3 * avg((of_drink - of_participant) ** 2) AS middle, 2 * avg((residual - of_drink) ** 2) AS bottom
    FROM nested
    GROUP BY model, df
), pooled AS (
    SELECT *, (top + 3 * middle + 4 * bottom) / 8 AS all_three,
        greatest(top, (top + 3 * middle) / 4, all_three) AS high,
        least(bottom, (3 * middle + 4 * bottom) / 7, all_three) AS low,
        (8 * all_three - high - 4 * low) / 3 AS between_them
    FROM strata
)
SELECT model, n, df, (high - between_them) / 8 AS var_participant, (between_them - low) / 2 AS var_drink,
    low AS var_residual,
    -n / 2 * (ln(2 * pi()) + 1 + (ln(high) + 3 * ln(between_them) + 4 * ln(low)) / 8) AS log_lik,
    2 * df - 2 * log_lik AS aic, df * ln(n) - 2 * log_lik AS bic
FROM pooled
