-- One row per respondent and item that their cohort is asked, unanswered ones included.
SELECT *
FROM survey_responses UNPIVOT INCLUDE NULLS (answer FOR item IN (COLUMNS('^[psn][0-9]+$')))
WHERE (cohort = 1 AND item <> 's14') OR (cohort = 2 AND item <> 'p7')
