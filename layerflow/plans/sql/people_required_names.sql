-- Violations of the two required-name rules, and whether the whole write is accepted.
WITH c AS (
  SELECT count(*) FILTER (WHERE First IS NULL) AS f, count(*) FILTER (WHERE Last IS NULL) AS l FROM people
)
SELECT 'First IS NOT NULL' AS rule, f AS violating_rows, f + l = 0 AS write_accepted FROM c
UNION ALL
SELECT 'Last IS NOT NULL', l, f + l = 0 FROM c
