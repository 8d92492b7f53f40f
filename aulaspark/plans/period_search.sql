-- School years whose description contains the default search text, ignoring case.
SELECT row_number() OVER (ORDER BY start_date DESC, period_id DESC) AS position, code, description, start_date, end_date, status
FROM periods WHERE contains(lower(description), 'ciclo')
