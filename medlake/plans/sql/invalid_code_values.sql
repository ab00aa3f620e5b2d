SELECT 'Patient' AS entity, 'gender' AS column_name, gender AS value, count(*) AS rows
FROM patient_history WHERE is_current AND gender IS NOT NULL AND gender NOT IN ('male','female','other','unknown') GROUP BY gender
UNION ALL
SELECT 'Encounter' AS entity, 'status' AS column_name, status AS value, count(*) AS rows
FROM encounter_history WHERE is_current AND status IS NOT NULL AND status NOT IN ('planned','arrived','triaged','in-progress','onleave','finished','cancelled','entered-in-error','unknown') GROUP BY status
UNION ALL
SELECT 'Observation' AS entity, 'status' AS column_name, status AS value, count(*) AS rows
FROM observation_history WHERE is_current AND status IS NOT NULL AND status NOT IN ('registered','preliminary','final','amended','corrected','cancelled','entered-in-error','unknown') GROUP BY status
UNION ALL
SELECT 'Condition' AS entity, 'clinical_status' AS column_name, clinical_status AS value, count(*) AS rows
FROM condition_history WHERE is_current AND clinical_status IS NOT NULL AND clinical_status NOT IN ('active','recurrence','relapse','inactive','remission','resolved') GROUP BY clinical_status
