-- Receipts, paying students and amount per school year, payment type and month.
SELECT period_id, kind, month, count(*) AS receipts, count(DISTINCT student_id) AS students,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM (SELECT DISTINCT * FROM payments) GROUP BY ALL
