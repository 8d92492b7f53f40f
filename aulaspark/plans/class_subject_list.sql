-- Subject assignments with class, subject and teacher names, newest record first.
SELECT row_number() OVER (ORDER BY cs.created_at DESC, cs.class_subject_id DESC) AS position, cs.class_subject_id, cs.period_id,
       cs.class_id, c.code AS class_code, c.name AS class_name, c.section, c.level, cs.subject_id, s.code AS subject_code,
       s.name AS subject_name, cs.teacher_id,
       (SELECT given_names || ' ' || surnames FROM people pe WHERE pe.teacher_id = cs.teacher_id) AS teacher_name
FROM class_subjects cs LEFT JOIN classes c USING (class_id) LEFT JOIN subjects s USING (subject_id)
