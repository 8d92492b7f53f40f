-- Study programs whose name contains the default search text, ignoring case.
SELECT program_id, program_code, program_name FROM program_list WHERE contains(lower(program_name), 'bachillerato')
