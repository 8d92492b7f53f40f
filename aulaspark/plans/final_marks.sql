-- Final mark per enrollment and subject: points over all terms divided by the number of terms, half up.
WITH plan AS (
    SELECT cs.class_subject_id, a.assessment_id FROM class_subjects cs, unnest(cs.assessments) AS u(a)
), grid AS (
    SELECT e.enrollment_id, e.period_id, cs.subject_id, CAST(len(p.terms) AS INTEGER) AS terms,
           CAST(COALESCE((SELECT sum(sc.score) FROM scores sc JOIN plan pl ON pl.assessment_id = sc.assessment_id
                          WHERE sc.enrollment_id = e.enrollment_id AND pl.class_subject_id = cs.class_subject_id), 0)
                AS DECIMAL(15,2)) AS points
    FROM enrollments e
    JOIN class_subjects cs ON cs.period_id = e.period_id AND cs.class_id = e.class_id
    JOIN periods p ON p.period_id = e.period_id
)
SELECT enrollment_id, period_id, subject_id, points, terms,
       CASE WHEN terms > 0 THEN CAST(sign(points) * floor((2 * abs(CAST(points * 100 AS BIGINT)) + terms) // (2 * terms)) / 100 AS DECIMAL(15,2)) END AS final_mark,
       points < 60 * terms AS failed
FROM grid
