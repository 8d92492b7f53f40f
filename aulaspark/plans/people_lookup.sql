-- People whose full name contains the default search text, with their position in the directory.
SELECT position, person_id, username, full_name, email, role FROM people_list WHERE contains(lower(full_name), 'gar')
