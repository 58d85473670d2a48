-- Outcome of offering each person as its own write.
SELECT person_id, First, Last, Age,
       CASE WHEN First IS NULL OR Last IS NULL THEN 'rejected_null'
            WHEN Age >= 50 THEN 'accepted_after_drop'
            ELSE 'accepted' END AS outcome
FROM people
