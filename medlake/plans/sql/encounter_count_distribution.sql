SELECT total_encounters, count(*) AS patients FROM (
SELECT p.id AS patient_id, p.name_family, p.gender, p.birth_date,
       count(DISTINCT e.id) AS total_encounters, min(e.period_start) AS first_encounter, max(e.period_start) AS last_encounter
FROM (SELECT DISTINCT id, name_family, gender, birth_date FROM patient_history WHERE is_current) p
LEFT JOIN encounter_history e ON e.subject_reference = 'Patient/' || p.id
GROUP BY p.id, p.name_family, p.gender, p.birth_date
) GROUP BY total_encounters
