SELECT 'Patient' AS entity, id, is_current, valid_from, valid_to,
       coalesce(record_hash, md5(concat_ws('||', name_family, gender, birth_date, address_city, address_state))) AS record_hash,
       record_hash IS NULL AS backfilled
FROM patient_history
UNION ALL
SELECT 'Encounter' AS entity, id, is_current, valid_from, valid_to,
       coalesce(record_hash, md5(concat_ws('||', status, class_code, subject_reference, strftime(period_start, '%Y-%m-%d %H:%M:%S'), strftime(period_end, '%Y-%m-%d %H:%M:%S')))) AS record_hash,
       record_hash IS NULL AS backfilled
FROM encounter_history
UNION ALL
SELECT 'Observation' AS entity, id, is_current, valid_from, valid_to,
       coalesce(record_hash, md5(concat_ws('||', status, code_code, subject_reference, value_quantity, value_unit))) AS record_hash,
       record_hash IS NULL AS backfilled
FROM observation_history
UNION ALL
SELECT 'Condition' AS entity, id, is_current, valid_from, valid_to,
       coalesce(record_hash, md5(concat_ws('||', clinical_status, code_code, subject_reference, strftime(onset_datetime, '%Y-%m-%d %H:%M:%S')))) AS record_hash,
       record_hash IS NULL AS backfilled
FROM condition_history
