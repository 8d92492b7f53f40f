-- Gaps and repeats in receipt numbers, and receipts of students not enrolled that year.
WITH l AS (SELECT DISTINCT * FROM cash_receipts),
n AS (
    SELECT period_id, receipt_no, lead(receipt_no) OVER (PARTITION BY period_id ORDER BY receipt_no) AS following
    FROM (SELECT DISTINCT period_id, receipt_no FROM l)
)
SELECT period_id, 'gap' AS finding, receipt_no + 1 AS first_no, following - 1 AS last_no, 0 AS lines, 0.00 AS amount,
       CAST([] AS BIGINT[]) AS student_ids
FROM n WHERE following > receipt_no + 1
UNION ALL
SELECT period_id, 'repeat', receipt_no, receipt_no, count(*), sum(amount), list_sort(list(DISTINCT student_id))
FROM l GROUP BY period_id, receipt_no HAVING count(*) > 1
UNION ALL
SELECT period_id, 'not_enrolled', receipt_no, receipt_no, count(*), sum(amount), list_sort(list(DISTINCT student_id))
FROM l WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.period_id = l.period_id AND e.student_id = l.student_id)
GROUP BY period_id, receipt_no
