-- Every cell (weekday 1 to 7, every slot in use) of every class's week, with its lesson or break.
WITH owners AS (SELECT DISTINCT period_id, class_id FROM timetable),
slots AS (SELECT DISTINCT slot FROM timetable),
days AS (SELECT CAST(range AS INTEGER) AS weekday FROM range(1, 8))
SELECT o.period_id, o.class_id, d.weekday, s.slot,
       CASE WHEN t.is_break = 'Y' THEN NULL ELSE t.subject_id END AS subject_id,
       CASE WHEN t.is_break = 'Y' OR t.is_break IS NULL THEN NULL ELSE sj.name END AS subject_name,
       t.is_break
FROM owners o CROSS JOIN slots s CROSS JOIN days d
LEFT JOIN (SELECT DISTINCT * FROM timetable) t ON t.period_id = o.period_id AND t.class_id = o.class_id AND t.weekday = d.weekday AND t.slot = s.slot
LEFT JOIN subjects sj ON sj.subject_id = t.subject_id
