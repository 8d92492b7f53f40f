-- The subject catalogue, newest first.
SELECT row_number() OVER (ORDER BY created_at DESC, subject_id DESC) AS position, subject_id, code, name, color, white_text, status
FROM subjects
