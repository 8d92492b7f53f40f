-- Who entered each school year, subject, class and person.
SELECT r.*, p.username AS creator_username, p.given_names AS creator_names
FROM (
    SELECT 'periods' AS source, period_id AS record_id, code, created_at, created_by FROM periods
    UNION ALL SELECT 'subjects', subject_id, code, created_at, created_by FROM subjects
    UNION ALL SELECT 'classes', class_id, code, created_at, created_by FROM classes
    UNION ALL SELECT 'people', person_id, username, created_at, created_by FROM people
) r LEFT JOIN people p ON p.person_id = r.created_by
