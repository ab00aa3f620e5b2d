SELECT id, name_family, gender, birth_date, address_city, address_state, valid_from, valid_to
FROM patient_history
WHERE valid_from <= DATE '2026-01-01' AND (valid_to IS NULL OR DATE '2026-01-01' < valid_to)
