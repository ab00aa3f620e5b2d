SELECT 'Patient' AS entity, day, sum(o) AS opened, sum(c) AS closed FROM (
  SELECT valid_from AS day, 1 AS o, 0 AS c FROM patient_history
  UNION ALL SELECT valid_to, 0, 1 FROM patient_history WHERE valid_to IS NOT NULL
) GROUP BY day
UNION ALL
SELECT 'Encounter' AS entity, day, sum(o) AS opened, sum(c) AS closed FROM (
  SELECT valid_from AS day, 1 AS o, 0 AS c FROM encounter_history
  UNION ALL SELECT valid_to, 0, 1 FROM encounter_history WHERE valid_to IS NOT NULL
) GROUP BY day
UNION ALL
SELECT 'Observation' AS entity, day, sum(o) AS opened, sum(c) AS closed FROM (
  SELECT valid_from AS day, 1 AS o, 0 AS c FROM observation_history
  UNION ALL SELECT valid_to, 0, 1 FROM observation_history WHERE valid_to IS NOT NULL
) GROUP BY day
UNION ALL
SELECT 'Condition' AS entity, day, sum(o) AS opened, sum(c) AS closed FROM (
  SELECT valid_from AS day, 1 AS o, 0 AS c FROM condition_history
  UNION ALL SELECT valid_to, 0, 1 FROM condition_history WHERE valid_to IS NOT NULL
) GROUP BY day
