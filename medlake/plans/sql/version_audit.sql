SELECT 'Patient' AS entity, count(DISTINCT id) AS unique_ids, count(*) AS total_records,
       count(*) FILTER (WHERE is_current) AS current_versions,
       count(*) FILTER (WHERE NOT is_current) AS historical_versions
FROM patient_history
UNION ALL
SELECT 'Encounter' AS entity, count(DISTINCT id) AS unique_ids, count(*) AS total_records,
       count(*) FILTER (WHERE is_current) AS current_versions,
       count(*) FILTER (WHERE NOT is_current) AS historical_versions
FROM encounter_history
UNION ALL
SELECT 'Observation' AS entity, count(DISTINCT id) AS unique_ids, count(*) AS total_records,
       count(*) FILTER (WHERE is_current) AS current_versions,
       count(*) FILTER (WHERE NOT is_current) AS historical_versions
FROM observation_history
UNION ALL
SELECT 'Condition' AS entity, count(DISTINCT id) AS unique_ids, count(*) AS total_records,
       count(*) FILTER (WHERE is_current) AS current_versions,
       count(*) FILTER (WHERE NOT is_current) AS historical_versions
FROM condition_history
