-- Report-card grid: every enrollment x subject of its class that year x term of the year, with the term's total.
WITH terms AS (
    SELECT p.period_id, t.term_id, t.term_no FROM periods p, unnest(p.terms) AS u(t)
), plan AS (
    SELECT cs.class_subject_id, a.assessment_id, a.term_no FROM class_subjects cs, unnest(cs.assessments) AS u(a)
), subj AS (
    SELECT cs.class_subject_id, cs.period_id, cs.class_id, cs.subject_id,
           row_number() OVER (PARTITION BY cs.period_id, cs.class_id ORDER BY s.code NULLS FIRST, cs.subject_id) AS subject_no
    FROM class_subjects cs LEFT JOIN subjects s USING (subject_id)
)
SELECT e.enrollment_id, e.student_id, e.period_id, e.class_id, sj.subject_id, CAST(sj.subject_no AS INTEGER) AS subject_no,
       t.term_id, t.term_no,
       CAST(COALESCE((SELECT sum(sc.score) FROM scores sc JOIN plan pl ON pl.assessment_id = sc.assessment_id
                      WHERE sc.enrollment_id = e.enrollment_id AND pl.class_subject_id = sj.class_subject_id
                        AND pl.term_no = t.term_no), 0) AS DECIMAL(15,2)) AS total
FROM enrollments e
JOIN subj sj ON sj.period_id = e.period_id AND sj.class_id = e.class_id
JOIN terms t ON t.period_id = e.period_id
