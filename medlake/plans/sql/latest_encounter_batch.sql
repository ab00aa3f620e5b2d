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
       json_extract_string(resource, '$.class.code') AS class_code, json_extract_string(resource, '$.class.display') AS class_display, json_extract_string(resource, '$.subject.reference') AS subject_reference,
       CASE WHEN regexp_full_match(json_extract_string(resource, '$.period.start'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(json_extract_string(resource, '$.period.start'), '%Y-%m-%d') AS TIMESTAMP)
       WHEN regexp_full_match(json_extract_string(resource, '$.period.start'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN CAST(try_cast(json_extract_string(resource, '$.period.start') AS TIMESTAMPTZ) AS TIMESTAMP) END AS period_start,
       CASE WHEN regexp_full_match(json_extract_string(resource, '$.period.end'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(json_extract_string(resource, '$.period.end'), '%Y-%m-%d') AS TIMESTAMP)
       WHEN regexp_full_match(json_extract_string(resource, '$.period.end'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN CAST(try_cast(json_extract_string(resource, '$.period.end') AS TIMESTAMPTZ) AS TIMESTAMP) END AS period_end,
       CAST(resource AS VARCHAR) AS raw_json, extraction_timestamp, api_url, ingestion_date
  FROM e WHERE starts_with(file_path, 'raw/Encounter/') AND entry_type = 'Encounter'
),
hashed AS (SELECT *, md5(concat_ws('||', status, class_code, subject_reference, strftime(period_start, '%Y-%m-%d %H:%M:%S'), strftime(period_end, '%Y-%m-%d %H:%M:%S'))) AS record_hash FROM bronze WHERE id IS NOT NULL),
batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_date DESC, extraction_timestamp DESC NULLS LAST,
                                 record_hash DESC) AS rn
    FROM hashed) WHERE rn = 1
)
SELECT * FROM batch
