-- Grading plan: every assessment with the points its class subject's term adds up to.
WITH plan AS (
    SELECT a.assessment_id, cs.class_subject_id, cs.period_id, cs.class_id, cs.subject_id, a.term_no, a.order_no,
           a.description, a.max_points
    FROM class_subjects cs, unnest(cs.assessments) AS u(a)
)
SELECT *, CAST(sum(max_points) OVER (PARTITION BY class_subject_id, term_no) AS BIGINT) AS term_points FROM plan
