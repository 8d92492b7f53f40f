-- School-wide tuition position over the solvency list.
SELECT CAST(sum(balance) AS DECIMAL(18,2)) AS net,
       CAST(CASE WHEN count(*) > 0 THEN COALESCE(sum(balance) FILTER (WHERE balance < 0), 0) END AS DECIMAL(18,2)) AS debt,
       CAST(CASE WHEN count(*) > 0 THEN COALESCE(sum(balance) FILTER (WHERE balance > 0), 0) END AS DECIMAL(18,2)) AS credit,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE balance < 0) END AS students_in_debt,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE balance > 0) END AS students_in_credit
FROM solvency_list
