-- Terms that have begun by the default moment, numbered per school year from the newest.
WITH terms AS (SELECT p.period_id, t.* FROM periods p, unnest(p.terms) AS u(t))
SELECT period_id, term_id, term_no, name, start_date, end_date,
       CAST(row_number() OVER (PARTITION BY period_id ORDER BY start_date DESC, term_id DESC) AS INTEGER) AS position
FROM terms WHERE CAST(start_date AS TIMESTAMP) <= TIMESTAMP '2026-06-15 10:00:00'
