-- Per current class: students with a known balance, how many owe, total debt and net balance.
SELECT class_id, class_code, class_name, level, count(*) AS students, count(*) FILTER (WHERE balance < 0) AS students_in_debt,
       CAST(COALESCE(sum(balance) FILTER (WHERE balance < 0), 0) AS DECIMAL(18,2)) AS debt,
       CAST(sum(balance) AS DECIMAL(18,2)) AS net
FROM solvency_list GROUP BY ALL
