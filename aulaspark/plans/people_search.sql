-- People whose full name contains the default search text, ignoring case.
SELECT person_id, username, given_names || ' ' || surnames AS full_name, email, role FROM people
WHERE contains(lower(given_names || ' ' || surnames), 'ar')
