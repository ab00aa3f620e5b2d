WITH people AS (
  SELECT 'Patient/' || id AS subject_reference,
         CASE WHEN min(byear) = max(byear) THEN min(byear) END AS birth_year
  FROM (SELECT id,
               CASE WHEN regexp_full_match(birth_date, '[0-9]{4}') THEN CAST(birth_date AS INTEGER)
                    WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}') AND try_cast(birth_date || '-01' AS DATE) IS NOT NULL
                      THEN CAST(substr(birth_date, 1, 4) AS INTEGER)
                    WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(birth_date AS DATE) IS NOT NULL
                      THEN CAST(substr(birth_date, 1, 4) AS INTEGER) END AS byear
        FROM patient_history WHERE is_current)
  GROUP BY id
),
v AS (
  SELECT e.class_code, CAST(year(e.period_start) - p.birth_year AS INTEGER) AS age
  FROM encounter_history e LEFT JOIN people p ON e.subject_reference = p.subject_reference
  WHERE e.is_current AND e.period_start IS NOT NULL
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'negative' WHEN age >= 90 THEN '90+'
            ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END AS age_band,
       class_code, count(*) AS encounters
FROM v GROUP BY 1, 2
