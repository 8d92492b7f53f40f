-- School years that have begun by the default moment, newest first.
SELECT row_number() OVER (ORDER BY start_date DESC, period_id DESC) AS position, period_id, code, description, start_date, end_date, status
FROM periods WHERE CAST(start_date AS TIMESTAMP) <= TIMESTAMP '2026-06-15 10:00:00'
