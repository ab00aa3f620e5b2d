SELECT 'Encounter' AS entity, CASE
    WHEN subject_reference IS NULL THEN 'missing'
    WHEN starts_with(subject_reference, 'http://') OR starts_with(subject_reference, 'https://') THEN 'absolute_url'
    WHEN starts_with(subject_reference, 'urn:') THEN 'urn'
    WHEN regexp_full_match(subject_reference, 'Patient/[^/]+') THEN 'patient'
    WHEN regexp_full_match(subject_reference, '[A-Za-z]+/[^/]+') THEN 'other_type'
    ELSE 'other' END AS form, count(*) AS rows
FROM encounter_history WHERE is_current GROUP BY 2
UNION ALL
SELECT 'Observation' AS entity, CASE
    WHEN subject_reference IS NULL THEN 'missing'
    WHEN starts_with(subject_reference, 'http://') OR starts_with(subject_reference, 'https://') THEN 'absolute_url'
    WHEN starts_with(subject_reference, 'urn:') THEN 'urn'
    WHEN regexp_full_match(subject_reference, 'Patient/[^/]+') THEN 'patient'
    WHEN regexp_full_match(subject_reference, '[A-Za-z]+/[^/]+') THEN 'other_type'
    ELSE 'other' END AS form, count(*) AS rows
FROM observation_history WHERE is_current GROUP BY 2
UNION ALL
SELECT 'Condition' AS entity, CASE
    WHEN subject_reference IS NULL THEN 'missing'
    WHEN starts_with(subject_reference, 'http://') OR starts_with(subject_reference, 'https://') THEN 'absolute_url'
    WHEN starts_with(subject_reference, 'urn:') THEN 'urn'
    WHEN regexp_full_match(subject_reference, 'Patient/[^/]+') THEN 'patient'
    WHEN regexp_full_match(subject_reference, '[A-Za-z]+/[^/]+') THEN 'other_type'
    ELSE 'other' END AS form, count(*) AS rows
FROM condition_history WHERE is_current GROUP BY 2
