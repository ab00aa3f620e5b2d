SELECT * FROM (
  WITH h AS (SELECT *, row_number() OVER () AS rid FROM patient_history),
  per AS (SELECT id, count(*) AS n, count(*) FILTER (WHERE is_current) AS o,
                 count(*) FILTER (WHERE valid_to = valid_from) AS z,
                 count(*) FILTER (WHERE is_current AND valid_to IS NOT NULL) AS w FROM h GROUP BY id),
  ov AS (SELECT x.id, count(DISTINCT x.rid) AS n FROM h x JOIN h y ON x.id = y.id AND x.rid <> y.rid
         AND greatest(x.valid_from, y.valid_from) < least(coalesce(x.valid_to, DATE '9999-12-31'), coalesce(y.valid_to, DATE '9999-12-31'))
         GROUP BY x.id),
  rep AS (SELECT id, sum(c - 1) AS n FROM (SELECT *, count(*) AS c FROM patient_history GROUP BY ALL HAVING count(*) > 1) GROUP BY id)
  SELECT 'Patient' AS entity, id, 'multiple_open' AS issue, o AS rows FROM per WHERE o > 1
  UNION ALL SELECT 'Patient', id, 'no_open', n FROM per WHERE o = 0
  UNION ALL SELECT 'Patient', id, 'zero_length', z FROM per WHERE z > 0
  UNION ALL SELECT 'Patient', id, 'open_with_end', w FROM per WHERE w > 0
  UNION ALL SELECT 'Patient', id, 'overlap', n FROM ov
  UNION ALL SELECT 'Patient', id, 'repeated_row', n FROM rep)
UNION ALL
SELECT * FROM (
  WITH h AS (SELECT *, row_number() OVER () AS rid FROM encounter_history),
  per AS (SELECT id, count(*) AS n, count(*) FILTER (WHERE is_current) AS o,
                 count(*) FILTER (WHERE valid_to = valid_from) AS z,
                 count(*) FILTER (WHERE is_current AND valid_to IS NOT NULL) AS w FROM h GROUP BY id),
  ov AS (SELECT x.id, count(DISTINCT x.rid) AS n FROM h x JOIN h y ON x.id = y.id AND x.rid <> y.rid
         AND greatest(x.valid_from, y.valid_from) < least(coalesce(x.valid_to, DATE '9999-12-31'), coalesce(y.valid_to, DATE '9999-12-31'))
         GROUP BY x.id),
  rep AS (SELECT id, sum(c - 1) AS n FROM (SELECT *, count(*) AS c FROM encounter_history GROUP BY ALL HAVING count(*) > 1) GROUP BY id)
  SELECT 'Encounter' AS entity, id, 'multiple_open' AS issue, o AS rows FROM per WHERE o > 1
  UNION ALL SELECT 'Encounter', id, 'no_open', n FROM per WHERE o = 0
  UNION ALL SELECT 'Encounter', id, 'zero_length', z FROM per WHERE z > 0
  UNION ALL SELECT 'Encounter', id, 'open_with_end', w FROM per WHERE w > 0
  UNION ALL SELECT 'Encounter', id, 'overlap', n FROM ov
  UNION ALL SELECT 'Encounter', id, 'repeated_row', n FROM rep)
UNION ALL
SELECT * FROM (
  WITH h AS (SELECT *, row_number() OVER () AS rid FROM observation_history),
  per AS (SELECT id, count(*) AS n, count(*) FILTER (WHERE is_current) AS o,
                 count(*) FILTER (WHERE valid_to = valid_from) AS z,
                 count(*) FILTER (WHERE is_current AND valid_to IS NOT NULL) AS w FROM h GROUP BY id),
  ov AS (SELECT x.id, count(DISTINCT x.rid) AS n FROM h x JOIN h y ON x.id = y.id AND x.rid <> y.rid
         AND greatest(x.valid_from, y.valid_from) < least(coalesce(x.valid_to, DATE '9999-12-31'), coalesce(y.valid_to, DATE '9999-12-31'))
         GROUP BY x.id),
  rep AS (SELECT id, sum(c - 1) AS n FROM (SELECT *, count(*) AS c FROM observation_history GROUP BY ALL HAVING count(*) > 1) GROUP BY id)
  SELECT 'Observation' AS entity, id, 'multiple_open' AS issue, o AS rows FROM per WHERE o > 1
  UNION ALL SELECT 'Observation', id, 'no_open', n FROM per WHERE o = 0
  UNION ALL SELECT 'Observation', id, 'zero_length', z FROM per WHERE z > 0
  UNION ALL SELECT 'Observation', id, 'open_with_end', w FROM per WHERE w > 0
  UNION ALL SELECT 'Observation', id, 'overlap', n FROM ov
  UNION ALL SELECT 'Observation', id, 'repeated_row', n FROM rep)
UNION ALL
SELECT * FROM (
  WITH h AS (SELECT *, row_number() OVER () AS rid FROM condition_history),
  per AS (SELECT id, count(*) AS n, count(*) FILTER (WHERE is_current) AS o,
                 count(*) FILTER (WHERE valid_to = valid_from) AS z,
                 count(*) FILTER (WHERE is_current AND valid_to IS NOT NULL) AS w FROM h GROUP BY id),
  ov AS (SELECT x.id, count(DISTINCT x.rid) AS n FROM h x JOIN h y ON x.id = y.id AND x.rid <> y.rid
         AND greatest(x.valid_from, y.valid_from) < least(coalesce(x.valid_to, DATE '9999-12-31'), coalesce(y.valid_to, DATE '9999-12-31'))
         GROUP BY x.id),
  rep AS (SELECT id, sum(c - 1) AS n FROM (SELECT *, count(*) AS c FROM condition_history GROUP BY ALL HAVING count(*) > 1) GROUP BY id)
  SELECT 'Condition' AS entity, id, 'multiple_open' AS issue, o AS rows FROM per WHERE o > 1
  UNION ALL SELECT 'Condition', id, 'no_open', n FROM per WHERE o = 0
  UNION ALL SELECT 'Condition', id, 'zero_length', z FROM per WHERE z > 0
  UNION ALL SELECT 'Condition', id, 'open_with_end', w FROM per WHERE w > 0
  UNION ALL SELECT 'Condition', id, 'overlap', n FROM ov
  UNION ALL SELECT 'Condition', id, 'repeated_row', n FROM rep)
