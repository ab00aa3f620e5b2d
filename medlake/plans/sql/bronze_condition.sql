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
  SELECT json_extract_string(resource, '$.id') AS id, json_extract_string(resource, '$.resourceType') AS resource_type, json_extract_string(resource, '$.clinicalStatus.coding[0].code') AS clinical_status,
       json_extract_string(resource, '$.code.coding[0].code') AS code_code, json_extract_string(resource, '$.code.coding[0].display') AS code_display,
       json_extract_string(resource, '$.subject.reference') AS subject_reference,
       CASE WHEN regexp_full_match(json_extract_string(resource, '$.onsetDateTime'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(json_extract_string(resource, '$.onsetDateTime'), '%Y-%m-%d') AS TIMESTAMP)
       WHEN regexp_full_match(json_extract_string(resource, '$.onsetDateTime'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN CAST(try_cast(json_extract_string(resource, '$.onsetDateTime') AS TIMESTAMPTZ) AS TIMESTAMP) END AS onset_datetime,
       CAST(resource AS VARCHAR) AS raw_json, extraction_timestamp, api_url, ingestion_date
  FROM e WHERE starts_with(file_path, 'raw/Condition/') AND entry_type = 'Condition'
)
SELECT * FROM bronze
