-- Administrators by name, with their count.
WITH t AS (SELECT * FROM people WHERE role IN ('G', 'P'))
SELECT row_number() OVER (ORDER BY given_names || ' ' || surnames NULLS FIRST, person_id) AS position, person_id,
       given_names || ' ' || surnames AS full_name, email, role, (SELECT count(*) FROM t) AS total
FROM t
