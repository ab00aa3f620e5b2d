SELECT p.address_state, c.code_code, count(DISTINCT p.id) AS patients, count(DISTINCT c.id) AS conditions
FROM condition_history c JOIN patient_history p ON c.subject_reference = 'Patient/' || p.id
WHERE c.is_current AND p.is_current GROUP BY 1, 2
