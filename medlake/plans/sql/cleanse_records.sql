WITH cells AS (
  SELECT 'Patient' AS entity, id, NULL AS code, unnest([
    {'c': 'name_family', 'v': name_family}, {'c': 'gender', 'v': gender}, {'c': 'birth_date', 'v': birth_date},
    {'c': 'address_city', 'v': address_city}, {'c': 'address_state', 'v': address_state}, {'c': 'address_country', 'v': address_country}]) AS x
  FROM patient_history WHERE is_current
  UNION ALL
  SELECT 'Encounter', id, NULL, unnest([
    {'c': 'status', 'v': status}, {'c': 'class_code', 'v': class_code}, {'c': 'class_display', 'v': class_display},
    {'c': 'subject_reference', 'v': subject_reference}])
  FROM encounter_history WHERE is_current
  UNION ALL
  SELECT 'Observation', id, nullif(trim(code_code, E' \t\r\n'), ''), unnest([
    {'c': 'status', 'v': status}, {'c': 'code_code', 'v': code_code}, {'c': 'code_display', 'v': code_display},
    {'c': 'subject_reference', 'v': subject_reference}, {'c': 'value_quantity', 'v': value_quantity}, {'c': 'value_unit', 'v': value_unit}])
  FROM observation_history WHERE is_current
  UNION ALL
  SELECT 'Condition', id, NULL, unnest([
    {'c': 'clinical_status', 'v': clinical_status}, {'c': 'code_code', 'v': code_code}, {'c': 'code_display', 'v': code_display},
    {'c': 'subject_reference', 'v': subject_reference}])
  FROM condition_history WHERE is_current
),
trimmed AS (SELECT entity, id, code, x.c AS column_name, x.v AS old_value, nullif(trim(x.v, E' \t\r\n'), '') AS t FROM cells),
units AS (
  SELECT code, lower(t) AS unit, t AS usual FROM trimmed WHERE column_name = 'value_unit' AND t IS NOT NULL GROUP BY code, t
  QUALIFY row_number() OVER (PARTITION BY code, lower(t) ORDER BY count(*) DESC, t) = 1
),
cleansed AS (
  SELECT entity, id, column_name, old_value, CASE
    WHEN column_name = 'gender' AND lower(t) IN ('male', 'female', 'other', 'unknown') THEN lower(t)
    WHEN entity = 'Encounter' AND column_name = 'status' AND lower(t) IN ('planned', 'arrived', 'triaged', 'in-progress', 'onleave',
      'finished', 'cancelled', 'entered-in-error', 'unknown') THEN lower(t)
    WHEN entity = 'Observation' AND column_name = 'status' AND lower(t) IN ('registered', 'preliminary', 'final', 'amended',
      'corrected', 'cancelled', 'entered-in-error', 'unknown') THEN lower(t)
    WHEN column_name = 'clinical_status' AND lower(t) IN ('active', 'recurrence', 'relapse', 'inactive', 'remission', 'resolved')
      THEN lower(t)
    WHEN column_name = 'subject_reference' AND regexp_matches(t, '(?i)(^|/)patient/[^/]+$')
      THEN 'Patient/' || split_part(t, '/', -1)
    WHEN column_name = 'value_unit' AND t IS NOT NULL THEN usual
    ELSE t END AS new_value
  FROM trimmed LEFT JOIN units ON column_name = 'value_unit' AND trimmed.code IS NOT DISTINCT FROM units.code AND lower(t) = unit
)
SELECT DISTINCT * FROM cleansed WHERE old_value IS DISTINCT FROM new_value
