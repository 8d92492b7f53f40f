-- First page of ten rows of the directory, with the total and number of pages.
SELECT position, person_id, full_name, (SELECT count(*) FROM people) AS total, CAST(ceil((SELECT count(*) FROM people) / 10) AS BIGINT) AS pages
FROM people_list WHERE position BETWEEN 1 AND 10
