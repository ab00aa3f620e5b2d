WITH events AS (
  SELECT subject_reference AS s, period_start AS event_time, 'Encounter' AS entity, id, class_code AS code FROM encounter_history WHERE is_current
  UNION SELECT subject_reference, effective_datetime, 'Observation', id, code_code FROM observation_history WHERE is_current
  UNION SELECT subject_reference, onset_datetime, 'Condition', id, code_code FROM condition_history WHERE is_current)
SELECT substr(s, 9) AS patient_id,
  row_number() OVER (PARTITION BY s ORDER BY event_time NULLS LAST, entity, id NULLS LAST, code NULLS LAST) AS position,
  event_time, entity, id, code
FROM events WHERE s LIKE 'Patient/_%'
