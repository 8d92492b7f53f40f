-- Year-end result per enrollment: G with no failed subject, D with one, P with more; exact half-up average.
WITH plan AS (
    SELECT cs.class_subject_id, a.assessment_id FROM class_subjects cs, unnest(cs.assessments) AS u(a)
), marks AS (
    SELECT e.enrollment_id, len(p.terms) AS terms,
           COALESCE((SELECT sum(sc.score) FROM scores sc JOIN plan pl ON pl.assessment_id = sc.assessment_id
                     WHERE sc.enrollment_id = e.enrollment_id AND pl.class_subject_id = cs.class_subject_id), 0) AS points
    FROM enrollments e
    JOIN class_subjects cs ON cs.period_id = e.period_id AND cs.class_id = e.class_id
    JOIN periods p ON p.period_id = e.period_id
), per AS (
    SELECT enrollment_id, count(*) FILTER (WHERE points < 60 * terms) AS failed_subjects,
           CAST(sum(points) * 100 AS BIGINT) AS cents, count(*) * max(terms) AS q
    FROM marks GROUP BY enrollment_id
)
SELECT e.enrollment_id, e.period_id, e.class_id, e.student_id,
       CASE WHEN per.q > 0 THEN CAST(sign(per.cents) * ((2 * abs(per.cents) + per.q) // (2 * per.q)) / 100 AS DECIMAL(5,2)) END AS average,
       CAST(COALESCE(per.failed_subjects, 0) AS INTEGER) AS failed_subjects,
       CASE WHEN COALESCE(per.failed_subjects, 0) = 0 THEN 'G' WHEN per.failed_subjects <= 1 THEN 'D' ELSE 'P' END AS result
FROM enrollments e LEFT JOIN per USING (enrollment_id)
