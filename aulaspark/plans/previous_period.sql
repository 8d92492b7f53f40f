-- The school year before each school year.
SELECT p.period_id,
       (SELECT q.period_id FROM periods q WHERE q.start_date < p.start_date ORDER BY q.start_date DESC, q.period_id DESC LIMIT 1) AS previous_period_id
FROM periods p WHERE EXISTS (SELECT 1 FROM periods q WHERE q.start_date < p.start_date)
