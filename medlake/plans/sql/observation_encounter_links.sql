WITH o AS (SELECT row_number() OVER () AS n, * FROM observation_history WHERE is_current),
links AS (
  SELECT o.n, e.id, row_number() OVER (PARTITION BY o.n ORDER BY e.period_start DESC, e.id DESC) AS place
  FROM o JOIN encounter_history e ON e.is_current AND e.subject_reference = o.subject_reference
    AND o.effective_datetime >= e.period_start
    AND (o.effective_datetime <= e.period_end OR (e.period_end IS NULL AND e.status = 'in-progress')))
SELECT o.id AS observation_id, o.subject_reference, o.effective_datetime, links.id AS encounter_id
FROM o LEFT JOIN links ON links.n = o.n AND links.place = 1
