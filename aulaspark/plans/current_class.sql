-- Current class: each enrolled student's enrollment in the school year that starts last.
SELECT e.student_id, e.period_id, e.class_id
FROM enrollments e JOIN periods p USING (period_id)
WHERE p.start_date = (SELECT max(p2.start_date) FROM enrollments e2 JOIN periods p2 USING (period_id) WHERE e2.student_id = e.student_id)
