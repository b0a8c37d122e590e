SELECT cohort, item, answer, count(*) AS respondents, count(*) / answered AS share,
    1 - answered / asked AS missing_share
FROM item_answers
JOIN (SELECT cohort, item, count(*) AS asked, count(answer) AS answered FROM item_answers GROUP BY ALL)
    USING (cohort, item)
WHERE answer IS NOT NULL
GROUP BY cohort, item, answer, asked, answered
