SELECT code_code, code_display, count(*) AS observation_count, count(DISTINCT subject_reference) AS unique_patients,
       avg(try_cast(value_quantity AS DOUBLE)) AS avg_value, min(try_cast(value_quantity AS DOUBLE)) AS min_value,
       max(try_cast(value_quantity AS DOUBLE)) AS max_value, value_unit
FROM observation_history WHERE is_current AND value_quantity IS NOT NULL
GROUP BY code_code, code_display, value_unit
