-- Each student's school years labelled with year code and class name, numbered from the newest.
SELECT e.student_id, CAST(row_number() OVER (PARTITION BY e.student_id ORDER BY p.start_date DESC, e.enrollment_id DESC) AS INTEGER) AS position,
       e.enrollment_id, e.period_id, p.code || ' ' || c.name AS label
FROM enrollments e LEFT JOIN periods p USING (period_id) LEFT JOIN classes c USING (class_id)
