-- Printable receipt fields for every distinct payment of a student enrolled that year.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT pa.period_id, pa.receipt_no, lpad(CAST(pa.receipt_no AS VARCHAR), CAST(greatest(3, length(CAST(pa.receipt_no AS VARCHAR))) AS INTEGER), '0') AS receipt_label,
       pe.given_names || ' ' || pe.surnames AS full_name, c.name AS class_name,
       CASE WHEN pa.kind = 'I' THEN 'Inscripción' ELSE 'Mensualidad' END ||
       CASE WHEN pa.kind = 'M' AND pa.month BETWEEN 1 AND 12 THEN ' - ' || ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][pa.month] ELSE '' END AS concept,
       strftime(pa.paid_on, '%-d/%-m/%Y') AS paid_on_text,
       'Q ' || CAST(pa.amount AS VARCHAR) AS amount_text,
       CASE WHEN pa.notes IS NULL OR length(pa.notes) = 0 THEN 'Sin observaciones' ELSE pa.notes END AS notes_text
FROM pay pa
JOIN enrollments e ON e.period_id = pa.period_id AND e.student_id = pa.student_id
LEFT JOIN classes c ON c.class_id = e.class_id
LEFT JOIN people pe ON pe.student_id = pa.student_id
