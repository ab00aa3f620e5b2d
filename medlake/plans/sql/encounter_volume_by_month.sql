SELECT CAST(date_trunc('month', CAST(period_start AS DATE)) AS DATE) AS month, class_code,
       count(*) AS encounters, count(DISTINCT subject_reference) AS patients
FROM encounter_history WHERE is_current AND period_start IS NOT NULL GROUP BY 1, 2
