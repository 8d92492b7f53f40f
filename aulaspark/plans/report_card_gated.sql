-- Gated report cards: the term's total only while the balance at the term's end (payments to the default moment) is not negative.
WITH terms AS (SELECT p.period_id, p.start_date, t.term_id, t.end_date FROM periods p, unnest(p.terms) AS u(t)),
months AS (SELECT CAST(range AS INTEGER) AS m FROM range(1, 11)),
pr AS (SELECT DISTINCT period_id, class_id, monthly_fee, enrollment_fee FROM prices),
paid AS (
    SELECT period_id, student_id, sum(amount) AS paid
    FROM (SELECT DISTINCT * FROM payments) WHERE paid_on <= DATE '2026-06-15' GROUP BY ALL
),
balances AS (
    SELECT e.enrollment_id, t.term_id,
           COALESCE(pd.paid, 0) - (pr.enrollment_fee + pr.monthly_fee * (
               SELECT count(*) FROM months
               WHERE make_date(year(t.start_date), m, 5) < t.end_date
                 AND NOT (pe.entry_period_id IS NOT DISTINCT FROM e.period_id AND pe.entry_month IS NOT NULL AND m < pe.entry_month)
           )) AS balance
    FROM enrollments e
    JOIN terms t ON t.period_id = e.period_id
    LEFT JOIN pr ON pr.period_id = e.period_id AND pr.class_id = e.class_id
    LEFT JOIN people pe ON pe.student_id = e.student_id
    LEFT JOIN paid pd ON pd.period_id = e.period_id AND pd.student_id = e.student_id
)
SELECT rc.enrollment_id, rc.subject_id, rc.term_id, rc.term_no, rc.subject_no, CAST(b.balance AS DECIMAL(18,2)) AS balance,
       COALESCE(b.balance >= 0, true) AS solvent,
       CASE WHEN COALESCE(b.balance >= 0, true) THEN rc.total END AS total
FROM report_card rc LEFT JOIN balances b USING (enrollment_id, term_id)
