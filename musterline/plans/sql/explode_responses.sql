SELECT response_id, pos, valid_from, json_extract_string(record, '/character_id') AS character_id
FROM $records
