WITH a AS (
  SELECT DISTINCT subject_reference, code_code FROM condition_history
  WHERE is_current AND clinical_status = 'active' AND code_code IS NOT NULL AND subject_reference LIKE 'Patient/_%')
SELECT x.code_code AS code_a, y.code_code AS code_b, count(*) AS patients
FROM a x JOIN a y ON x.subject_reference = y.subject_reference AND x.code_code < y.code_code
GROUP BY 1, 2
