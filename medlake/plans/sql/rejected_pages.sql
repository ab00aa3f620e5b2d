SELECT file_path, resource_type, ingestion_date, CAST(length(body) AS INTEGER) AS body_chars
FROM fhir_pages
WHERE ends_with(file_path, '.json') AND NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
