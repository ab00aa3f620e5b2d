SELECT r.clinical_status AS from_value, s.clinical_status AS to_value, count(*) AS transitions
FROM condition_history r JOIN condition_history s ON r.id = s.id AND r.valid_to = s.valid_from
WHERE r IS DISTINCT FROM s GROUP BY 1, 2
