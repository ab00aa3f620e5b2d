SELECT file_path, ingestion_date, extraction_timestamp,
       CAST(date_diff('day', CAST(extraction_timestamp AS DATE), CAST(ingestion_date AS DATE)) AS INTEGER) AS days_late
FROM fhir_pages
WHERE ends_with(file_path, '.json') AND extraction_timestamp IS NOT NULL
  AND CAST(extraction_timestamp AS DATE) < CAST(ingestion_date AS DATE)
