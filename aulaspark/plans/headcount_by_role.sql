-- Number of people per role code.
SELECT role, count(*) AS people FROM people GROUP BY role
