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
u AS (SELECT entry_type, resource_id, json_extract_string(resource, '$.meta.lastUpdated') AS t
      FROM e WHERE resource IS NOT NULL AND resource_id IS NOT NULL)
SELECT entry_type, resource_id, max(CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
       WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN CAST(try_cast(t AS TIMESTAMPTZ) AS TIMESTAMP) END) AS last_updated
FROM u GROUP BY ALL HAVING max(CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
       WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN CAST(try_cast(t AS TIMESTAMPTZ) AS TIMESTAMP) END) >= TIMESTAMP '2026-04-01 00:00:00'
