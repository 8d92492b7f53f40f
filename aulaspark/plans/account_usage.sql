-- How often, when and from how many devices every person signed in, and the last sign-in's details.
WITH l AS (SELECT DISTINCT * FROM logins),
latest AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY logged_at DESC, login_id DESC) = 1),
used AS (
    SELECT person_id, count(*) AS sign_ins, count(DISTINCT nullif(device, '')) AS devices, min(logged_at) AS first_at,
           max(logged_at) AS last_at
    FROM l GROUP BY person_id
)
SELECT p.person_id, p.username, p.role, p.has_password, COALESCE(u.sign_ins, 0) AS sign_ins,
       COALESCE(u.devices, 0) AS devices, u.first_at, u.last_at, nullif(t.device, '') AS last_device,
       nullif(t.ip, '') AS last_ip, nullif(t.place, '') AS last_place
FROM people p LEFT JOIN used u USING (person_id) LEFT JOIN latest t USING (person_id)
