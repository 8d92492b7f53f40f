-- Classes whose name or program name contains the default search text, ignoring case.
SELECT class_id, code, name, section, level, program_name FROM classes
WHERE contains(lower(name), 'bach') OR COALESCE(contains(lower(program_name), 'bach'), false)
