-- Directory of all people, numbered by full name.
SELECT row_number() OVER (ORDER BY pe.given_names || ' ' || pe.surnames NULLS FIRST, pe.person_id) AS position, pe.person_id, pe.username,
       pe.given_names || ' ' || pe.surnames AS full_name, pe.email, pe.role, pe.phone, pe.teacher_id, pe.teacher_status, pe.specialty,
       pe.student_id, pe.student_status, p.code AS entry_period_code, pe.entry_month
FROM people pe LEFT JOIN periods p ON p.period_id = pe.entry_period_id
