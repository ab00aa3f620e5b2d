WITH readings AS (
  SELECT DISTINCT subject_reference, code_code, effective_datetime FROM observation_history
  WHERE is_current AND subject_reference IS NOT NULL AND code_code IS NOT NULL AND effective_datetime IS NOT NULL
    AND value_quantity IS NOT NULL
),
gaps AS (
  SELECT *, lag(effective_datetime) OVER (PARTITION BY subject_reference, code_code ORDER BY effective_datetime) AS previous_datetime
  FROM readings
),
days AS (
  SELECT *, (epoch_us(effective_datetime) - epoch_us(previous_datetime)) / 86400000000 AS gap_days FROM gaps
  WHERE previous_datetime IS NOT NULL
),
usual AS (SELECT *, median(gap_days) OVER (PARTITION BY subject_reference, code_code) AS usual_days FROM days)
SELECT * FROM usual WHERE round(gap_days * 86400000000) > 3 * usual_days * 86400000000 + 0.25
