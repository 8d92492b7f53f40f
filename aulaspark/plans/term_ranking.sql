-- Every student's total and shared place in class, per term.
WITH points AS (
    SELECT sc.enrollment_id, c.period_id, c.class_id, u.a.term_no AS term_no, sum(sc.score) AS total
    FROM class_subjects c, unnest(c.assessments) AS u(a), scores sc
    WHERE sc.assessment_id = u.a.assessment_id
    GROUP BY ALL
), totals AS (
    SELECT e.enrollment_id, e.student_id, e.period_id, e.class_id, t.term_id, t.term_no, COALESCE(p.total, 0) AS total
    FROM enrollments e
    JOIN (SELECT period_id, unnest(terms, recursive := true) FROM periods) t ON t.period_id = e.period_id
    LEFT JOIN points p ON p.enrollment_id = e.enrollment_id AND p.period_id = e.period_id AND p.class_id = e.class_id
      AND p.term_no = t.term_no
)
SELECT *, rank() OVER (PARTITION BY period_id, class_id, term_id ORDER BY total DESC) AS place FROM totals
