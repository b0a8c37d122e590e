SELECT participant, groups, score::DOUBLE AS score,
    groups[-1] || ' Pints' AS drink,
    if(groups LIKE 'dim%', 'Dim', 'Bright') AS lights,
    if(groups[-1] = '0', -3, 1) AS alcvno,
    CASE groups[-1] WHEN '0' THEN 0 WHEN '2' THEN -2 ELSE 1 END AS twov46,
    CASE groups[-1] WHEN '4' THEN -1 WHEN '6' THEN 1 ELSE 0 END AS fourv6,
    if(groups LIKE 'dim%', -1, 1) AS dimvbright
FROM rating_trials
UNPIVOT INCLUDE NULLS (score FOR groups IN (dim_0, bright_0, dim_2, bright_2, dim_4, bright_4, dim_6, bright_6))
