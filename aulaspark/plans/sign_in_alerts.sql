-- Sign-ins from a device that the person had never used before, other than their first.
WITH l AS (SELECT DISTINCT * FROM logins),
n AS (
    SELECT *, lag(logged_at) OVER w AS previous_at, row_number() OVER w AS nth,
           row_number() OVER (PARTITION BY person_id, device ORDER BY logged_at, login_id) AS device_use,
           row_number() OVER (PARTITION BY person_id, ip ORDER BY logged_at, login_id) AS ip_use
    FROM l WINDOW w AS (PARTITION BY person_id ORDER BY logged_at, login_id)
)
SELECT login_id, person_id, logged_at, previous_at, device, nullif(ip, '') AS ip,
       COALESCE(ip <> '' AND ip_use = 1, false) AS new_ip
FROM n WHERE nth > 1 AND device <> '' AND device_use = 1
