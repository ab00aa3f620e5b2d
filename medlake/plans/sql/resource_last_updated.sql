SELECT 'Patient' AS entity, count(*) AS rows, count(lu) AS with_last_updated, min(lu) AS earliest, max(lu) AS latest
FROM (SELECT CASE WHEN regexp_full_match(json_extract_string(raw_json, '$.meta.lastUpdated'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(json_extract_string(raw_json, '$.meta.lastUpdated'), '%Y-%m-%d') AS TIMESTAMP)
       WHEN regexp_full_match(json_extract_string(raw_json, '$.meta.lastUpdated'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN CAST(try_cast(json_extract_string(raw_json, '$.meta.lastUpdated') AS TIMESTAMPTZ) AS TIMESTAMP) END AS lu FROM patient_history WHERE is_current)
UNION ALL
SELECT 'Encounter' AS entity, count(*) AS rows, count(lu) AS with_last_updated, min(lu) AS earliest, max(lu) AS latest
FROM (SELECT CASE WHEN regexp_full_match(json_extract_string(raw_json, '$.meta.lastUpdated'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(json_extract_string(raw_json, '$.meta.lastUpdated'), '%Y-%m-%d') AS TIMESTAMP)
       WHEN regexp_full_match(json_extract_string(raw_json, '$.meta.lastUpdated'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN CAST(try_cast(json_extract_string(raw_json, '$.meta.lastUpdated') AS TIMESTAMPTZ) AS TIMESTAMP) END AS lu FROM encounter_history WHERE is_current)
UNION ALL
SELECT 'Observation' AS entity, count(*) AS rows, count(lu) AS with_last_updated, min(lu) AS earliest, max(lu) AS latest
FROM (SELECT CASE WHEN regexp_full_match(json_extract_string(raw_json, '$.meta.lastUpdated'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(json_extract_string(raw_json, '$.meta.lastUpdated'), '%Y-%m-%d') AS TIMESTAMP)
       WHEN regexp_full_match(json_extract_string(raw_json, '$.meta.lastUpdated'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN CAST(try_cast(json_extract_string(raw_json, '$.meta.lastUpdated') AS TIMESTAMPTZ) AS TIMESTAMP) END AS lu FROM observation_history WHERE is_current)
UNION ALL
SELECT 'Condition' AS entity, count(*) AS rows, count(lu) AS with_last_updated, min(lu) AS earliest, max(lu) AS latest
FROM (SELECT CASE WHEN regexp_full_match(json_extract_string(raw_json, '$.meta.lastUpdated'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(json_extract_string(raw_json, '$.meta.lastUpdated'), '%Y-%m-%d') AS TIMESTAMP)
       WHEN regexp_full_match(json_extract_string(raw_json, '$.meta.lastUpdated'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN CAST(try_cast(json_extract_string(raw_json, '$.meta.lastUpdated') AS TIMESTAMPTZ) AS TIMESTAMP) END AS lu FROM condition_history WHERE is_current)
