-- Tuition schedule: slots 0 to 10 of every priced enrollment, late fee once the due day (5th) has passed.
WITH slots AS (SELECT CAST(range AS INTEGER) AS slot FROM range(0, 11)),
names(slot, name) AS (VALUES (0, 'Inscripción'), (1, 'Enero'), (2, 'Febrero'), (3, 'Marzo'), (4, 'Abril'), (5, 'Mayo'),
    (6, 'Junio'), (7, 'Julio'), (8, 'Agosto'), (9, 'Septiembre'), (10, 'Octubre'))
SELECT e.enrollment_id, e.student_id, e.period_id, s.slot, CASE WHEN s.slot = 0 THEN 'I' ELSE 'M' END AS kind,
       n.name || ' ' || p.code AS label,
       CAST(CASE WHEN s.slot = 0 THEN pr.enrollment_fee
                 WHEN s.slot >= 2 AND DATE '2026-06-15' > make_date(year(p.start_date), s.slot, 5) THEN pr.monthly_fee + pr.late_fee
                 ELSE pr.monthly_fee END AS DECIMAL(16,2)) AS amount
FROM enrollments e
JOIN (SELECT DISTINCT * FROM prices) pr ON pr.period_id = e.period_id AND pr.class_id = e.class_id
JOIN periods p ON p.period_id = e.period_id
CROSS JOIN slots s JOIN names n ON n.slot = s.slot
