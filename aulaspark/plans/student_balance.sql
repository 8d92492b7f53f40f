-- Balance per enrollment at the default moment: distinct payments up to that date minus fees due before it.
WITH months AS (SELECT CAST(range AS INTEGER) AS m FROM range(1, 11)),
pr AS (SELECT DISTINCT period_id, class_id, monthly_fee, enrollment_fee FROM prices),
due AS (
    SELECT e.enrollment_id, e.student_id, e.period_id,
           pr.enrollment_fee + pr.monthly_fee * (
               SELECT count(*) FROM months
               WHERE make_date(year(p.start_date), m, 5) < DATE '2026-06-15'
                 AND NOT (pe.entry_period_id IS NOT DISTINCT FROM e.period_id AND pe.entry_month IS NOT NULL AND m < pe.entry_month)
           ) AS due, pr.monthly_fee IS NOT NULL AS priced
    FROM enrollments e
    LEFT JOIN pr ON pr.period_id = e.period_id AND pr.class_id = e.class_id
    JOIN periods p ON p.period_id = e.period_id
    LEFT JOIN people pe ON pe.student_id = e.student_id
), paid AS (
    SELECT period_id, student_id, sum(amount) AS paid
    FROM (SELECT DISTINCT * FROM payments) WHERE paid_on <= DATE '2026-06-15' GROUP BY ALL
)
SELECT d.enrollment_id, d.student_id, d.period_id, CAST(d.due AS DECIMAL(18,2)) AS due,
       CAST(CASE WHEN d.due IS NOT NULL THEN COALESCE(pd.paid, 0) END AS DECIMAL(18,2)) AS paid,
       CAST(COALESCE(pd.paid, 0) - d.due AS DECIMAL(18,2)) AS balance
FROM due d LEFT JOIN paid pd ON pd.period_id = d.period_id AND pd.student_id = d.student_id
