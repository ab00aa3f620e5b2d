SELECT resource_type, file_path, ingestion_date AS partition_date, page_number, api_url, extraction_timestamp,
       CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
            THEN CAST(CASE WHEN json_type(body, '$.entry') = 'ARRAY' THEN json_array_length(body, '$.entry') ELSE 0 END AS BIGINT)
       END AS entry_count
FROM fhir_pages WHERE ends_with(file_path, '.json')
