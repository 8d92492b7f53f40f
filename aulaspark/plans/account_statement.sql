-- Statement of account: fees and payments of every enrollment with a price row up to 15 June 2026, with running balance.
WITH fee AS (
    SELECT e.enrollment_id, e.period_id, e.student_id, p.start_date, pr.enrollment_fee, pr.monthly_fee, pe.entry_month
    FROM enrollments e
    JOIN periods p ON p.period_id = e.period_id
    JOIN (SELECT DISTINCT period_id, class_id, enrollment_fee, monthly_fee FROM prices) pr
      ON pr.period_id = e.period_id AND pr.class_id = e.class_id
    LEFT JOIN people pe ON pe.student_id = e.student_id AND pe.entry_period_id = e.period_id
), entry AS (
    SELECT enrollment_id, start_date AS entry_date, 0 AS slot, NULL AS receipt_no, -enrollment_fee AS amount FROM fee
    UNION ALL
    SELECT enrollment_id, make_date(year(start_date), m, 5), m, NULL, -monthly_fee
    FROM fee, range(1, 11) r(m)
    WHERE make_date(year(start_date), m, 5) < DATE '2026-06-15' AND (entry_month IS NULL OR m >= entry_month)
    UNION ALL
    SELECT f.enrollment_id, y.paid_on, NULL, y.receipt_no, y.amount
    FROM fee f JOIN (SELECT DISTINCT * FROM payments) y ON y.period_id = f.period_id AND y.student_id = f.student_id
    WHERE y.paid_on <= DATE '2026-06-15'
)
SELECT enrollment_id, row_number() OVER w AS entry_no, entry_date, slot, receipt_no, amount, sum(amount) OVER w AS balance
FROM entry
WINDOW w AS (PARTITION BY enrollment_id ORDER BY entry_date, slot NULLS LAST, receipt_no ROWS UNBOUNDED PRECEDING)
