SELECT code_code, value_unit, CAST(effective_datetime AS DATE) AS day, count(*) AS observations,
       avg(v) AS avg_value, min(v) AS min_value, max(v) AS max_value
FROM (SELECT *, try_cast(value_quantity AS DOUBLE) AS v FROM observation_history WHERE is_current)
WHERE effective_datetime IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2, 3
