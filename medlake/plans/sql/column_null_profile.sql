SELECT 'patient_history' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'resource_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "resource_type" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'name_family' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "name_family" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'name_given' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "name_given" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'gender' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "gender" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'birth_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "birth_date" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'address_city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "address_city" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'address_state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "address_state" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'address_country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "address_country" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'raw_json' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "raw_json" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'extraction_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "extraction_timestamp" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'api_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "api_url" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'ingestion_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ingestion_date" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'record_hash' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "record_hash" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'is_current' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "is_current" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'valid_from' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "valid_from" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'patient_history' AS table_name, 'valid_to' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "valid_to" IS NULL) AS nulls FROM patient_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'resource_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "resource_type" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "status" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'class_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "class_code" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'class_display' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "class_display" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'subject_reference' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "subject_reference" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'period_start' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "period_start" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'period_end' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "period_end" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'raw_json' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "raw_json" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'extraction_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "extraction_timestamp" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'api_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "api_url" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'ingestion_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ingestion_date" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'record_hash' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "record_hash" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'is_current' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "is_current" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'valid_from' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "valid_from" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'encounter_history' AS table_name, 'valid_to' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "valid_to" IS NULL) AS nulls FROM encounter_history
UNION ALL
SELECT 'observation_history' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'resource_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "resource_type" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "status" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'code_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "code_code" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'code_display' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "code_display" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'subject_reference' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "subject_reference" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'effective_datetime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "effective_datetime" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'value_quantity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "value_quantity" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'value_unit' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "value_unit" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'raw_json' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "raw_json" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'extraction_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "extraction_timestamp" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'api_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "api_url" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'ingestion_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ingestion_date" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'record_hash' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "record_hash" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'is_current' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "is_current" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'valid_from' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "valid_from" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'observation_history' AS table_name, 'valid_to' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "valid_to" IS NULL) AS nulls FROM observation_history
UNION ALL
SELECT 'condition_history' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) AS nulls FROM condition_history
UNION ALL
SELECT 'condition_history' AS table_name, 'resource_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "resource_type" IS NULL) AS nulls FROM condition_history
UNION ALL
SELECT 'condition_history' AS table_name, 'clinical_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "clinical_status" IS NULL) AS nulls FROM condition_history
UNION ALL
SELECT 'condition_history' AS table_name, 'code_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "code_code" IS NULL) AS nulls FROM condition_history
UNION ALL
SELECT 'condition_history' AS table_name, 'code_display' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "code_display" IS NULL) AS nulls FROM condition_history
UNION ALL
SELECT 'condition_history' AS table_name, 'subject_reference' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "subject_reference" IS NULL) AS nulls FROM condition_history
UNION ALL
SELECT 'condition_history' AS table_name, 'onset_datetime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "onset_datetime" IS NULL) AS nulls FROM condition_history
UNION ALL
SELECT 'condition_history' AS table_name, 'raw_json' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "raw_json" IS NULL) AS nulls FROM condition_history
UNION ALL
SELECT 'condition_history' AS table_name, 'extraction_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "extraction_timestamp" IS NULL) AS nulls FROM condition_history
UNION ALL
SELECT 'condition_history' AS table_name, 'api_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "api_url" IS NULL) AS nulls FROM condition_history
UNION ALL
SELECT 'condition_history' AS table_name, 'ingestion_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "ingestion_date" IS NULL) AS nulls FROM condition_history
UNION ALL
SELECT 'condition_history' AS table_name, 'record_hash' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "record_hash" IS NULL) AS nulls FROM condition_history
UNION ALL
SELECT 'condition_history' AS table_name, 'is_current' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "is_current" IS NULL) AS nulls FROM condition_history
UNION ALL
SELECT 'condition_history' AS table_name, 'valid_from' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "valid_from" IS NULL) AS nulls FROM condition_history
UNION ALL
SELECT 'condition_history' AS table_name, 'valid_to' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "valid_to" IS NULL) AS nulls FROM condition_history
