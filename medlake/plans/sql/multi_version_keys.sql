SELECT 'Patient' AS entity, id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS open_versions
FROM patient_history GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'Encounter' AS entity, id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS open_versions
FROM encounter_history GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'Observation' AS entity, id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS open_versions
FROM observation_history GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'Condition' AS entity, id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS open_versions
FROM condition_history GROUP BY id HAVING count(*) > 1
