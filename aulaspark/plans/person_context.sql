-- Sign-in context of every person.
WITH latest AS (SELECT CAST(year(max(start_date)) AS INTEGER) AS latest_year, arg_max(period_id, start_date) AS staff_period FROM periods),
pid AS (
    SELECT pe.*, l.latest_year,
           CASE WHEN pe.role = 'A' THEN (SELECT e.period_id FROM enrollments e JOIN periods p USING (period_id) WHERE e.student_id = pe.student_id
                                        ORDER BY p.start_date DESC LIMIT 1)
                ELSE l.staff_period END AS pid,
           CASE WHEN pe.role = 'A' THEN (SELECT class_id FROM current_class cc WHERE cc.student_id = pe.student_id) END AS current_class_id
    FROM people pe CROSS JOIN latest l
)
SELECT x.person_id, x.username, x.email, x.role, x.student_id, x.latest_year, x.pid AS period_id, p.code AS period_code,
       p.description AS period_description, x.current_class_id, x.must_change_password, x.has_password
FROM pid x LEFT JOIN periods p ON p.period_id = x.pid
