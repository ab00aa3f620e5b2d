WITH manifest AS (
  SELECT resource_type, ingestion_date, extraction_timestamp,
         CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
              THEN CASE WHEN json_type(body, '$.entry') = 'ARRAY' THEN json_array_length(body, '$.entry') ELSE 0 END END AS entry_count
  FROM fhir_pages WHERE ends_with(file_path, '.json')
),
grid AS (
  SELECT d.ingestion_date, r.resource
  FROM (SELECT DISTINCT ingestion_date FROM fhir_pages) d,
       (VALUES ('Patient'), ('Encounter'), ('Observation'), ('Condition')) r(resource)
),
g AS (
  SELECT resource_type, ingestion_date, count(*) AS pages, count(entry_count) AS parsed, sum(entry_count) AS entries,
         max(extraction_timestamp) AS ts
  FROM manifest GROUP BY ALL
)
SELECT 'raw_' || grid.resource || '_' || replace(grid.ingestion_date, '-', '') || '000000' AS log_id,
       'raw_ingestion' AS pipeline, grid.resource, grid.ingestion_date, 'raw' AS layer, g.ts AS timestamp,
       CASE WHEN coalesce(g.pages, 0) = coalesce(g.parsed, 0) THEN 'SUCCESS' WHEN g.parsed = 0 THEN 'FAILED' ELSE 'PARTIAL' END AS status,
       CAST(coalesce(g.entries, 0) AS INTEGER) AS record_count
FROM grid LEFT JOIN g ON g.resource_type = grid.resource AND g.ingestion_date = grid.ingestion_date
