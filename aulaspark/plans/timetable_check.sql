-- Teachers in two classes at once, lessons without a subject or teacher, and subjects without lessons.
WITH lesson AS (SELECT DISTINCT period_id, class_id, subject_id, weekday, slot FROM timetable WHERE is_break = 'N'),
taught AS (
    SELECT l.*, cs.teacher_id, cs.class_subject_id
    FROM lesson l LEFT JOIN class_subjects cs
      ON cs.period_id = l.period_id AND cs.class_id = l.class_id AND cs.subject_id = l.subject_id
)
SELECT 'double_booked' AS problem, t.period_id, t.class_id, t.subject_id, t.teacher_id, t.weekday, t.slot
FROM taught t
WHERE EXISTS (SELECT 1 FROM taught o WHERE o.teacher_id = t.teacher_id AND o.period_id = t.period_id
              AND o.weekday = t.weekday AND o.slot = t.slot AND o.class_id <> t.class_id)
UNION ALL
SELECT CASE WHEN class_subject_id IS NULL THEN 'not_assigned' ELSE 'no_teacher' END, period_id, class_id, subject_id,
       teacher_id, weekday, slot
FROM taught WHERE teacher_id IS NULL
UNION ALL
SELECT 'no_lesson', cs.period_id, cs.class_id, cs.subject_id, cs.teacher_id, NULL, NULL
FROM class_subjects cs
WHERE EXISTS (SELECT 1 FROM timetable t WHERE t.period_id = cs.period_id AND t.class_id = cs.class_id)
  AND NOT EXISTS (SELECT 1 FROM lesson l WHERE l.period_id = cs.period_id AND l.class_id = cs.class_id
                  AND l.subject_id = cs.subject_id)
