-- Adding rule Age < 50 before and after deleting ages 50 and over.
SELECT 1 AS attempt, 'agefilter' AS rule_name, count(*) FILTER (WHERE Age >= 50) AS violating_rows,
       count(*) FILTER (WHERE Age >= 50) = 0 AS added
FROM people
UNION ALL
SELECT 2, 'agefilter', 0, true
