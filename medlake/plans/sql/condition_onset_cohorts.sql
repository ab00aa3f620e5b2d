WITH onsets AS (
  SELECT subject_reference AS s, code_code, min(onset_datetime) AS onset FROM condition_history
  WHERE is_current AND code_code IS NOT NULL AND onset_datetime IS NOT NULL AND subject_reference LIKE 'Patient/_%' GROUP BY ALL),
counted AS (
  SELECT o.*, (SELECT count(DISTINCT e.id) FROM encounter_history e
    WHERE e.is_current AND e.subject_reference = o.s AND e.period_start > o.onset) AS later FROM onsets o)
SELECT code_code, CAST(date_trunc('month', onset) AS DATE) AS onset_month, count(*) AS patients,
  count(*) FILTER (later > 0) AS patients_with_later, CAST(sum(later) AS BIGINT) AS later_encounters
FROM counted GROUP BY 1, 2
