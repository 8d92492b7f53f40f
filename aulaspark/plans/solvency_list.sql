-- Solvency list: students in their current class with a known balance, numbered by level, class code, student.
SELECT row_number() OVER (ORDER BY c.level NULLS FIRST, c.code NULLS FIRST, pe.student_id) AS position,
       pe.student_id, pe.person_id, pe.username, pe.given_names || ' ' || pe.surnames AS full_name, pe.email,
       cc.class_id, c.code AS class_code, c.name AS class_name, c.section, c.level, b.balance, b.balance >= 0 AS solvent
FROM people pe
JOIN current_class cc ON cc.student_id = pe.student_id
JOIN student_balance b ON b.student_id = cc.student_id AND b.period_id = cc.period_id
LEFT JOIN classes c ON c.class_id = cc.class_id
WHERE b.balance IS NOT NULL
