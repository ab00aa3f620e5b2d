SELECT 'Encounter' AS entity, id, subject_reference FROM encounter_history
WHERE is_current AND subject_reference LIKE 'Patient/_%'
  AND substr(subject_reference, 9) NOT IN (SELECT id FROM patient_history WHERE is_current)
UNION ALL
SELECT 'Observation' AS entity, id, subject_reference FROM observation_history
WHERE is_current AND subject_reference LIKE 'Patient/_%'
  AND substr(subject_reference, 9) NOT IN (SELECT id FROM patient_history WHERE is_current)
UNION ALL
SELECT 'Condition' AS entity, id, subject_reference FROM condition_history
WHERE is_current AND subject_reference LIKE 'Patient/_%'
  AND substr(subject_reference, 9) NOT IN (SELECT id FROM patient_history WHERE is_current)
