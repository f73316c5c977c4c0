-- The records of the responses that no defect voids.
SELECT * FROM $records
WHERE response_id NOT IN (SELECT response_id FROM $profile_defects WHERE voids)
