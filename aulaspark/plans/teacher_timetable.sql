-- Every lesson with its teacher, class and subject.
SELECT DISTINCT cs.teacher_id, t.period_id, t.weekday, t.slot, t.start_time, t.end_time, t.class_id, c.code AS class_code,
       c.name AS class_name, t.subject_id, s.name AS subject_name
FROM timetable t
JOIN class_subjects cs ON cs.period_id = t.period_id AND cs.class_id = t.class_id AND cs.subject_id = t.subject_id
LEFT JOIN classes c ON c.class_id = t.class_id
LEFT JOIN subjects s ON s.subject_id = t.subject_id
WHERE t.is_break = 'N' AND cs.teacher_id IS NOT NULL
