-- Fee list: every class in every school year, zero where unset, flagging classes whose students already paid.
SELECT p.period_id, c.class_id, c.code, c.name, c.section, c.level,
       CAST(COALESCE(pr.monthly_fee, 0) AS DECIMAL(15,2)) AS monthly_fee,
       CAST(COALESCE(pr.enrollment_fee, 0) AS DECIMAL(15,2)) AS enrollment_fee,
       CAST(COALESCE(pr.late_fee, 0) AS DECIMAL(15,2)) AS late_fee,
       CASE WHEN EXISTS (SELECT 1 FROM payments pa JOIN enrollments e ON e.student_id = pa.student_id AND e.period_id = pa.period_id
                         WHERE pa.period_id = p.period_id AND e.class_id = c.class_id) THEN 'Y' ELSE 'N' END AS has_payments
FROM periods p CROSS JOIN classes c
LEFT JOIN (SELECT DISTINCT period_id, class_id, monthly_fee, enrollment_fee, late_fee FROM prices) pr
       ON pr.period_id = p.period_id AND pr.class_id = c.class_id
