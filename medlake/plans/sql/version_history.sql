SELECT id, name_family, gender, birth_date, address_city, address_state, is_current, valid_from, valid_to,
       CASE WHEN is_current THEN 'CURRENT VERSION' ELSE 'HISTORICAL VERSION' END AS version_type
FROM patient_history WHERE id IN ('900000042', '1000000001', '1000000002')
