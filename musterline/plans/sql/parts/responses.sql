-- Each distinct response, with its body as `doc` if that is JSON.
SELECT DISTINCT response_id, valid_from, CASE WHEN json_valid(body) THEN body END AS doc
FROM profile_responses
