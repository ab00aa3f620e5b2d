SELECT 'Patient' AS entity, id, record_hash, is_current AND following IS NULL AS is_current, valid_from,
  CASE WHEN is_current THEN coalesce(following, valid_to) ELSE valid_to END AS valid_to,
  is_current AND following IS NOT NULL AS closed_now
FROM (
  SELECT *, lead(valid_from) OVER (PARTITION BY id, is_current ORDER BY valid_from, extraction_timestamp, record_hash) AS following
  FROM (SELECT DISTINCT * REPLACE (coalesce(record_hash, md5(concat_ws('||', name_family, gender, birth_date, address_city, address_state))) AS record_hash) FROM patient_history))
UNION ALL
SELECT 'Encounter' AS entity, id, record_hash, is_current AND following IS NULL AS is_current, valid_from,
  CASE WHEN is_current THEN coalesce(following, valid_to) ELSE valid_to END AS valid_to,
  is_current AND following IS NOT NULL AS closed_now
FROM (
  SELECT *, lead(valid_from) OVER (PARTITION BY id, is_current ORDER BY valid_from, extraction_timestamp, record_hash) AS following
  FROM (SELECT DISTINCT * REPLACE (coalesce(record_hash, md5(concat_ws('||', status, class_code, subject_reference, strftime(period_start, '%Y-%m-%d %H:%M:%S'), strftime(period_end, '%Y-%m-%d %H:%M:%S')))) AS record_hash) FROM encounter_history))
UNION ALL
SELECT 'Observation' AS entity, id, record_hash, is_current AND following IS NULL AS is_current, valid_from,
  CASE WHEN is_current THEN coalesce(following, valid_to) ELSE valid_to END AS valid_to,
  is_current AND following IS NOT NULL AS closed_now
FROM (
  SELECT *, lead(valid_from) OVER (PARTITION BY id, is_current ORDER BY valid_from, extraction_timestamp, record_hash) AS following
  FROM (SELECT DISTINCT * REPLACE (coalesce(record_hash, md5(concat_ws('||', status, code_code, subject_reference, value_quantity, value_unit))) AS record_hash) FROM observation_history))
UNION ALL
SELECT 'Condition' AS entity, id, record_hash, is_current AND following IS NULL AS is_current, valid_from,
  CASE WHEN is_current THEN coalesce(following, valid_to) ELSE valid_to END AS valid_to,
  is_current AND following IS NOT NULL AS closed_now
FROM (
  SELECT *, lead(valid_from) OVER (PARTITION BY id, is_current ORDER BY valid_from, extraction_timestamp, record_hash) AS following
  FROM (SELECT DISTINCT * REPLACE (coalesce(record_hash, md5(concat_ws('||', clinical_status, code_code, subject_reference, strftime(onset_datetime, '%Y-%m-%d %H:%M:%S')))) AS record_hash) FROM condition_history))
