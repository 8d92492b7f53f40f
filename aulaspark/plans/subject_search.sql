-- Subjects whose name contains the default search text, ignoring case.
SELECT subject_id, code, name, status FROM subjects WHERE contains(lower(name), 'ica')
