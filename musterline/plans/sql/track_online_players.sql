SELECT character_id, last_seq AS login_seq FROM $presence WHERE online
