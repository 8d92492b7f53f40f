-- Active teachers by name, with their count.
WITH t AS (SELECT * FROM people WHERE role IN ('M', 'P') AND teacher_status = 'A')
SELECT row_number() OVER (ORDER BY given_names || ' ' || surnames NULLS FIRST, person_id) AS position, person_id, teacher_id,
       given_names || ' ' || surnames AS full_name, email, specialty, degree, (SELECT count(*) FROM t) AS total
FROM t
