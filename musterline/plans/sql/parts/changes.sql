-- Each login and logout once.
SELECT *, event_name = 'PlayerLogin' AS is_login
FROM $events
WHERE event_name IN ('PlayerLogin', 'PlayerLogout')
