WITH members (cohort, composite, items) AS (
    VALUES (1, 1, 's1 s2 s3 s5 s7 s10 s11 n4'), (1, 2, 's4 s6 s9'), (1, 3, 's2 s3 s7 n1 n3 n9 n10'), (1, 4, 'p1 p2 p3'),
        (1, 5, 'p6 p7 s13'), (1, 6, 'p4 p5'), (1, 7, 's8 n8'), (1, 8, 'n6 n10'),
        (2, 1, 'p4 p5 s4 s7 s8 s13 s14 n1 n2 n3 n5 n6 n7 n8 n9 n10'), (2, 2, 'p6 s1 s2 s3 s5 s7 s8 s10 s11 s12 s14 n4'),
        (2, 3, 'p1 p2 p3'), (2, 4, 's4 s6 s9 s10 n2'), (2, 5, 'p5 p6 s14 n7')
), scored AS (
    SELECT respondent_id, cohort, status_group, composite, if(count(answer) = count(*), avg(answer), NULL) AS score
    FROM item_answers JOIN (SELECT *, unnest(string_split(items, ' ')) AS item FROM members) USING (cohort, item)
    GROUP BY respondent_id, cohort, status_group, composite
)
SELECT respondent_id, cohort, status_group,
    f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4, f[5] AS f5, f[6] AS f6, f[7] AS f7, f[8] AS f8
FROM (SELECT respondent_id, cohort, status_group, list(score ORDER BY composite) AS f FROM scored GROUP BY ALL)
