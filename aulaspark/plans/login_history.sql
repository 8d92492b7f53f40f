-- Sign-in history of distinct logins with the person's name, newest first.
SELECT row_number() OVER (ORDER BY l.logged_at DESC, l.login_id DESC) AS position, l.login_id, l.person_id,
       pe.given_names || ' ' || pe.surnames AS full_name, l.device, l.ip, l.place, l.latitude, l.longitude, l.logged_at
FROM (SELECT DISTINCT * FROM logins) l LEFT JOIN people pe USING (person_id)
