WITH cur AS (
  SELECT * FROM encounter_history WHERE is_current AND subject_reference LIKE 'Patient/_%'
),
fin AS (
  SELECT DISTINCT id, class_code, subject_reference, period_end FROM cur
  WHERE status = 'finished' AND period_end IS NOT NULL AND (period_start IS NULL OR period_end >= period_start)
),
flagged AS (
  SELECT f.*, EXISTS (
    SELECT 1 FROM cur c
    WHERE c.subject_reference = f.subject_reference
      AND c.period_start > f.period_end AND c.period_start <= f.period_end + INTERVAL 30 DAY
  ) AS readmitted
  FROM fin f
)
SELECT class_code, count(*) AS finished, count(*) FILTER (WHERE readmitted) AS readmitted,
       count(*) FILTER (WHERE readmitted) / count(*) AS rate
FROM flagged GROUP BY class_code
