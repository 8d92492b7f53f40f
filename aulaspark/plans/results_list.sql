-- Year-end results with student and class, numbered by level, class name, full name and enrollment.
SELECT row_number() OVER (ORDER BY c.level NULLS FIRST, c.name NULLS FIRST, pe.given_names || ' ' || pe.surnames NULLS FIRST, r.enrollment_id) AS position,
       r.enrollment_id, r.period_id, c.level, c.code AS class_code, c.name AS class_name, pe.person_id, pe.username,
       pe.given_names || ' ' || pe.surnames AS full_name, r.average, r.result
FROM compute_results r LEFT JOIN classes c USING (class_id) LEFT JOIN people pe ON pe.student_id = r.student_id
