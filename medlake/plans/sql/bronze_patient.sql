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
  SELECT json_extract_string(resource, '$.id') AS id, json_extract_string(resource, '$.resourceType') AS resource_type, json_extract_string(resource, '$.name[0].family') AS name_family,
       coalesce(CAST(json_extract(resource, '$.name[0].given') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS name_given,
       json_extract_string(resource, '$.gender') AS gender, json_extract_string(resource, '$.birthDate') AS birth_date, json_extract_string(resource, '$.address[0].city') AS address_city,
       json_extract_string(resource, '$.address[0].state') AS address_state, json_extract_string(resource, '$.address[0].country') AS address_country,
       CAST(resource AS VARCHAR) AS raw_json, extraction_timestamp, api_url, ingestion_date
  FROM e WHERE starts_with(file_path, 'raw/Patient/') AND entry_type = 'Patient'
)
SELECT * FROM bronze
