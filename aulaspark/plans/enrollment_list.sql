-- Every enrollment with student, class and school year, newest record first.
SELECT row_number() OVER (ORDER BY e.created_at DESC, e.enrollment_id DESC) AS position, e.enrollment_id, e.period_id,
       p.code AS period_code, e.class_id, c.code AS class_code, c.name AS class_name, c.level, e.student_id, pe.person_id,
       pe.username, pe.given_names || ' ' || pe.surnames AS full_name
FROM enrollments e LEFT JOIN periods p USING (period_id) LEFT JOIN classes c USING (class_id)
LEFT JOIN people pe ON pe.student_id = e.student_id
