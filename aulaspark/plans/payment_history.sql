-- Payment history: distinct payments with labels, numbered per student and year by month (nulls first), receipt.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT pa.period_id, pa.receipt_no, pa.student_id,
       CAST(row_number() OVER (PARTITION BY pa.student_id, pa.period_id ORDER BY pa.month NULLS FIRST, pa.receipt_no) AS INTEGER) AS position,
       CASE WHEN pa.kind = 'M' THEN 'Mensualidad' ELSE 'Inscripción' END AS kind_label,
       CASE pa.month WHEN 1 THEN 'Enero' WHEN 2 THEN 'Febrero' WHEN 3 THEN 'Marzo' WHEN 4 THEN 'Abril' WHEN 5 THEN 'Mayo'
            WHEN 6 THEN 'Junio' WHEN 7 THEN 'Julio' WHEN 8 THEN 'Agosto' WHEN 9 THEN 'Septiembre' WHEN 10 THEN 'Octubre' END AS month_label,
       pa.amount, pa.paid_on, p.description AS period_description
FROM pay pa LEFT JOIN periods p USING (period_id)
