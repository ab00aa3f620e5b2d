SELECT subject_reference, code_code, id AS observation_id, effective_datetime, value_quantity, value_unit FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_reference, code_code ORDER BY effective_datetime DESC, id DESC,
                                                              ingestion_date DESC, extraction_timestamp DESC NULLS LAST,
                                                              value_quantity DESC NULLS LAST, value_unit DESC NULLS LAST) AS rn
  FROM observation_history
  WHERE is_current AND subject_reference IS NOT NULL AND code_code IS NOT NULL AND effective_datetime IS NOT NULL)
WHERE rn = 1
