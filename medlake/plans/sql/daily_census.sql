WITH stays AS (
  SELECT id, subject_reference, class_code, CAST(period_start AS DATE) AS first,
    coalesce(CAST(period_end AS DATE), CASE WHEN status <> 'finished' THEN DATE '2026-04-20' END) AS last
  FROM encounter_history
  WHERE is_current AND status IN ('arrived', 'triaged', 'in-progress', 'onleave', 'finished')
    AND (period_end IS NULL OR period_end >= period_start))
SELECT CAST(day AS DATE) AS day, class_code, count(DISTINCT id) AS encounters, count(DISTINCT subject_reference) AS patients
FROM (SELECT *, unnest(generate_series(first, last, INTERVAL 1 DAY)) AS day FROM stays WHERE first <= last) GROUP BY 1, 2
