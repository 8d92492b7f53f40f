-- Receipts that the cash desks' lists and the recorded payments do not agree on.
WITH l AS (
    SELECT period_id, receipt_no, count(*) AS lines, sum(amount) AS listed, min(student_id) AS student_id, min(paid_on) AS paid_on
    FROM (SELECT DISTINCT * FROM cash_receipts) GROUP BY ALL
),
p AS (SELECT DISTINCT * FROM payments)
SELECT period_id, receipt_no,
       CASE WHEN p.amount IS NULL THEN 'not_recorded' WHEN l.lines IS NULL THEN 'not_listed' ELSE 'differs' END AS finding,
       COALESCE(l.lines, 0) AS lines, COALESCE(l.listed, 0) AS listed, COALESCE(p.amount, 0) AS recorded,
       COALESCE(l.listed, 0) - COALESCE(p.amount, 0) AS difference
FROM l FULL JOIN p USING (period_id, receipt_no)
WHERE NOT COALESCE(l.lines = 1 AND l.student_id = p.student_id AND l.listed = p.amount AND l.paid_on = p.paid_on, false)
