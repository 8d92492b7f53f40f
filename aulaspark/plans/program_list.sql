-- Study programs with the number of classes in each, named as on their lowest-numbered class.
SELECT program_id, arg_min(program_code, class_id) AS program_code, arg_min(program_name, class_id) AS program_name, count(*) AS classes
FROM classes WHERE program_id IS NOT NULL GROUP BY program_id
