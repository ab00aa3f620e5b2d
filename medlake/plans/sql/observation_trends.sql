WITH readings AS (
  SELECT subject_reference, code_code, value_unit, id AS observation_id, effective_datetime, CAST(value_quantity AS DOUBLE) AS value
  FROM observation_history
  WHERE is_current AND subject_reference IS NOT NULL AND code_code IS NOT NULL AND effective_datetime IS NOT NULL
    AND regexp_full_match(value_quantity, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
  QUALIFY row_number() OVER (PARTITION BY subject_reference, code_code, value_unit, id, effective_datetime
    ORDER BY ingestion_date DESC, extraction_timestamp DESC, value DESC) = 1)
SELECT *, value - previous_value AS change FROM (
  SELECT *, lag(effective_datetime) OVER w AS previous_datetime, lag(value) OVER w AS previous_value FROM readings
  WINDOW w AS (PARTITION BY subject_reference, code_code, value_unit ORDER BY effective_datetime, observation_id))
WHERE previous_datetime IS NOT NULL
