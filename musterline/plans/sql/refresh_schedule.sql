WITH answers AS $answers, cached AS $no_memberships, fetched AS $found
SELECT * FROM $attempts
