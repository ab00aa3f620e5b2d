SELECT id, resource_type, name_family, name_given, gender, birth_date, address_city, address_state,
       address_country, record_hash, valid_from
FROM patient_history WHERE is_current
