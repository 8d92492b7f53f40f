-- Score sheet: each assessment's class roster of that year, numbered by full name, with score or 0.
WITH plan AS (
    SELECT a.assessment_id, cs.class_subject_id, cs.period_id, cs.class_id
    FROM class_subjects cs, unnest(cs.assessments) AS u(a)
)
SELECT pl.assessment_id, pl.class_subject_id, e.enrollment_id, e.student_id,
       pe.given_names || ' ' || pe.surnames AS full_name,
       CAST(row_number() OVER (PARTITION BY pl.assessment_id ORDER BY pe.given_names || ' ' || pe.surnames NULLS FIRST, e.enrollment_id) AS INTEGER) AS row_no,
       CAST(COALESCE(sc.score, 0) AS DECIMAL(5,2)) AS score
FROM plan pl
JOIN enrollments e ON e.period_id = pl.period_id AND e.class_id = pl.class_id
LEFT JOIN people pe ON pe.student_id = e.student_id
LEFT JOIN scores sc ON sc.enrollment_id = e.enrollment_id AND sc.assessment_id = pl.assessment_id
