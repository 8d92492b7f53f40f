-- Passed, failed and retake counts per school year and class, over the default year-end results.
SELECT r.period_id, r.class_id, c.code, c.name, c.section,
       count(*) FILTER (WHERE result = 'G') AS passed, count(*) FILTER (WHERE result = 'P') AS failed,
       count(*) FILTER (WHERE result = 'D') AS retake
FROM compute_results r LEFT JOIN classes c USING (class_id)
GROUP BY ALL
