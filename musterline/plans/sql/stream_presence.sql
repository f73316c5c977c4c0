SELECT * FROM $presence
