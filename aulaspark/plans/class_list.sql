-- All classes with their program, numbered by level, then code.
SELECT row_number() OVER (ORDER BY level NULLS FIRST, code NULLS FIRST, class_id) AS position, class_id, code, name, section, level,
       program_id, program_code, program_name
FROM classes
