-- Each login once.
SELECT * FROM $events WHERE event_name = 'PlayerLogin'
