WITH p AS (SELECT DISTINCT id FROM patient_history WHERE is_current),
e AS (SELECT subject_reference, count(DISTINCT id) AS n FROM encounter_history WHERE is_current GROUP BY 1),
o AS (SELECT subject_reference, count(*) AS n, max(effective_datetime) AS last FROM observation_history WHERE is_current GROUP BY 1),
c AS (SELECT subject_reference, count(DISTINCT id) AS n FROM condition_history WHERE is_current AND clinical_status = 'active' GROUP BY 1)
SELECT p.id AS patient_id, coalesce(e.n, 0) AS encounters, coalesce(o.n, 0) AS observations,
       coalesce(c.n, 0) AS active_conditions, o.last AS last_observation
FROM p LEFT JOIN e ON e.subject_reference = 'Patient/' || p.id
       LEFT JOIN o ON o.subject_reference = 'Patient/' || p.id
       LEFT JOIN c ON c.subject_reference = 'Patient/' || p.id
