-- Unpaid charges: schedule slots that no payment of the same student, year and month settles.
SELECT f.* FROM fee_schedule f
WHERE NOT EXISTS (SELECT 1 FROM payments pa WHERE pa.period_id = f.period_id AND pa.student_id = f.student_id AND pa.month = f.slot)
