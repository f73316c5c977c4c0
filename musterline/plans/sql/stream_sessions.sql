SELECT * EXCLUDE (logout_seq) FROM $play_sessions WHERE end_ts IS NOT NULL
