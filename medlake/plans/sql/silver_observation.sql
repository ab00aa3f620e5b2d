WITH pages AS (
  SELECT * FROM fhir_pages
  WHERE ends_with(file_path, '.json') AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
lists AS (
  SELECT file_path, resource_type, ingestion_date, page_number, api_url, extraction_timestamp,
         CASE WHEN json_type(body, '$.entry') = 'ARRAY' THEN json_extract(body, '$.entry[*]') ELSE [] END AS l
  FROM pages
),
entries AS (
  SELECT file_path, resource_type, ingestion_date, page_number, api_url, extraction_timestamp,
         CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS entry_index, unnest(l) AS entry
  FROM lists
),
e AS (
  SELECT *, CASE WHEN json_type(entry, '$.resource') IS NOT NULL AND json_type(entry, '$.resource') <> 'NULL'
                 THEN json_extract(entry, '$.resource') END AS resource,
         json_extract_string(entry, '$.resource.resourceType') AS entry_type,
         json_extract_string(entry, '$.resource.id') AS resource_id
  FROM entries
),
bronze AS (
  SELECT json_extract_string(resource, '$.id') AS id, json_extract_string(resource, '$.resourceType') AS resource_type, json_extract_string(resource, '$.status') AS status,
       json_extract_string(resource, '$.code.coding[0].code') AS code_code, json_extract_string(resource, '$.code.coding[0].display') AS code_display,
       json_extract_string(resource, '$.subject.reference') AS subject_reference,
       CASE WHEN regexp_full_match(json_extract_string(resource, '$.effectiveDateTime'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(json_extract_string(resource, '$.effectiveDateTime'), '%Y-%m-%d') AS TIMESTAMP)
       WHEN regexp_full_match(json_extract_string(resource, '$.effectiveDateTime'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN CAST(try_cast(json_extract_string(resource, '$.effectiveDateTime') AS TIMESTAMPTZ) AS TIMESTAMP) END AS effective_datetime,
       json_extract_string(resource, '$.valueQuantity.value') AS value_quantity, json_extract_string(resource, '$.valueQuantity.unit') AS value_unit,
       CAST(resource AS VARCHAR) AS raw_json, extraction_timestamp, api_url, ingestion_date
  FROM e WHERE starts_with(file_path, 'raw/Observation/') AND entry_type = 'Observation'
),
hashed AS (SELECT *, md5(concat_ws('||', status, code_code, subject_reference, value_quantity, value_unit)) AS record_hash FROM bronze WHERE id IS NOT NULL),
batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_date DESC, extraction_timestamp DESC NULLS LAST,
                                 record_hash DESC) AS rn
    FROM hashed) WHERE rn = 1
),
open_rows AS (SELECT id, coalesce(record_hash, md5(concat_ws('||', status, code_code, subject_reference, value_quantity, value_unit))) AS h FROM observation_history WHERE is_current),
classified AS (
  SELECT b.id, CASE WHEN NOT EXISTS (SELECT 1 FROM open_rows o WHERE o.id = b.id) THEN 'new'
                    WHEN EXISTS (SELECT 1 FROM open_rows o WHERE o.id = b.id AND o.h = b.record_hash) THEN 'unchanged'
                    ELSE 'changed' END AS change_type,
         b.record_hash AS batch_hash, (SELECT count(*) FROM open_rows o WHERE o.id = b.id) AS open_versions
  FROM batch b
)
SELECT h.* REPLACE (
         CASE WHEN h.is_current AND c.id IS NOT NULL THEN false ELSE h.is_current END AS is_current,
         CASE WHEN h.is_current AND c.id IS NOT NULL THEN DATE '2026-04-20' ELSE h.valid_to END AS valid_to)
FROM observation_history h LEFT JOIN (SELECT id FROM classified WHERE change_type = 'changed') c ON h.id = c.id
UNION ALL
SELECT b.*, true AS is_current, DATE '2026-04-20' AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM batch b JOIN classified c ON b.id = c.id WHERE c.change_type <> 'unchanged'
