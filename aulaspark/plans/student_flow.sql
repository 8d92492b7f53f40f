-- New, promoted, repeating, moved down and returning students per school year and level, and who left afterwards.
WITH a AS (
    SELECT e.student_id, e.period_id, c.level, p.start_date, v.previous_period_id AS before
    FROM enrollments e JOIN classes c USING (class_id) JOIN periods p USING (period_id) LEFT JOIN previous_period v USING (period_id)
    QUALIFY row_number() OVER (PARTITION BY e.student_id, e.period_id ORDER BY e.enrollment_id DESC) = 1
),
f AS (
    SELECT a.*, b.level AS last_level,
           EXISTS (SELECT 1 FROM a o WHERE o.student_id = a.student_id AND o.start_date < a.start_date) AS earlier,
           EXISTS (SELECT 1 FROM a o WHERE o.student_id = a.student_id AND o.before = a.period_id) AS stays
    FROM a LEFT JOIN a b ON b.student_id = a.student_id AND b.period_id = a.before
)
SELECT period_id, level, count(*) AS students, count(*) FILTER (NOT earlier) AS first_time,
       count(*) FILTER (earlier AND last_level IS NULL) AS returning, count(*) FILTER (level > last_level) AS promoted,
       count(*) FILTER (level = last_level) AS repeating, count(*) FILTER (level < last_level) AS moved_down,
       CASE WHEN period_id IN (SELECT before FROM a WHERE before IS NOT NULL) THEN count(*) FILTER (NOT stays) END AS left_after
FROM f GROUP BY period_id, level
