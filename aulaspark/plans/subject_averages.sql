-- Per school year, class and subject: students, average final mark (exact, half up) and failures.
WITH plan AS (
    SELECT cs.class_subject_id, a.assessment_id FROM class_subjects cs, unnest(cs.assessments) AS u(a)
), marks AS (
    SELECT e.period_id, e.class_id, cs.subject_id, len(p.terms) AS terms,
           COALESCE((SELECT sum(sc.score) FROM scores sc JOIN plan pl ON pl.assessment_id = sc.assessment_id
                     WHERE sc.enrollment_id = e.enrollment_id AND pl.class_subject_id = cs.class_subject_id), 0) AS points
    FROM enrollments e
    JOIN class_subjects cs ON cs.period_id = e.period_id AND cs.class_id = e.class_id
    JOIN periods p ON p.period_id = e.period_id
), agg AS (
    SELECT period_id, class_id, subject_id, count(*) AS students, CAST(sum(points) * 100 AS BIGINT) AS cents,
           count(*) * max(terms) AS q, count(*) FILTER (WHERE points < 60 * terms) AS failed
    FROM marks GROUP BY ALL
)
SELECT period_id, class_id, subject_id, students,
       CASE WHEN q > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + q) // (2 * q)) / 100 AS DECIMAL(15,2)) END AS average_mark,
       failed
FROM agg
