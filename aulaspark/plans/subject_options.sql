-- Subjects each class has been assigned in any school year, with the latest such year.
SELECT cs.class_id, cs.subject_id, s.code AS subject_code, s.name AS subject_name, max(cs.period_id) AS latest_period_id
FROM class_subjects cs LEFT JOIN subjects s USING (subject_id) GROUP BY ALL
