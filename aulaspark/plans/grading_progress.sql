-- Expected, entered and missing scores of every class subject and term, with its teacher.
SELECT cs.class_subject_id, t.term_no, cs.period_id, cs.class_id, cs.subject_id, cs.teacher_id,
       (SELECT max(p.given_names || ' ' || p.surnames) FROM people p WHERE p.teacher_id = cs.teacher_id) AS teacher_name,
       COALESCE(n.students, 0) AS students, len(list_filter(cs.assessments, lambda a: a.term_no = t.term_no)) AS assessments,
       COALESCE(n.students, 0) * len(list_filter(cs.assessments, lambda a: a.term_no = t.term_no)) AS expected,
       COALESCE(s.entered, 0) AS entered,
       COALESCE(n.students, 0) * len(list_filter(cs.assessments, lambda a: a.term_no = t.term_no)) - COALESCE(s.entered, 0) AS missing
FROM class_subjects cs
JOIN (SELECT period_id, unnest(terms, recursive := true) FROM periods) t ON t.period_id = cs.period_id
LEFT JOIN (SELECT period_id, class_id, count(*) AS students FROM enrollments GROUP BY ALL) n
  ON n.period_id = cs.period_id AND n.class_id = cs.class_id
LEFT JOIN (
    SELECT c.class_subject_id, u.a.term_no AS term_no, count(*) AS entered
    FROM class_subjects c, unnest(c.assessments) AS u(a), scores sc, enrollments e
    WHERE sc.assessment_id = u.a.assessment_id AND sc.score IS NOT NULL AND e.enrollment_id = sc.enrollment_id
      AND e.period_id = c.period_id AND e.class_id = c.class_id
    GROUP BY ALL
) s ON s.class_subject_id = cs.class_subject_id AND s.term_no = t.term_no
