-- Candidates for school year 9: promoted or repeating after last year's result, or never enrolled.
WITH prev AS (SELECT previous_period_id AS period_id FROM previous_period WHERE period_id = 9),
active AS (SELECT student_id, person_id, given_names || ' ' || surnames AS full_name FROM people WHERE student_status = 'A' AND student_id IS NOT NULL)
SELECT a.student_id, a.person_id, a.full_name, c.name AS class_name, r.result,
       CAST(CASE WHEN r.result = 'G' THEN c.level + 1 ELSE c.level END AS INTEGER) AS target_level, c.program_id
FROM compute_results r JOIN prev USING (period_id) JOIN active a USING (student_id) LEFT JOIN classes c USING (class_id)
WHERE r.result IN ('G', 'P') AND NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = r.student_id AND e.period_id = 9)
UNION ALL
SELECT a.student_id, a.person_id, a.full_name, 'Sin grado anterior', 'N', NULL, NULL
FROM active a WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = a.student_id)
