SELECT CAST(row_number() OVER (ORDER BY patient_id NULLS FIRST, name_family NULLS FIRST, address_city NULLS FIRST,
         address_state NULLS FIRST, gender NULLS FIRST, birth_date NULLS FIRST) AS INTEGER) AS position, *
FROM (
SELECT id AS patient_id, name_family, name_given[1] AS first_name, gender, birth_date,
       CAST(CASE
         WHEN regexp_full_match(birth_date, '[0-9]{4}') THEN 2026 - CAST(birth_date AS INTEGER)
         WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}') AND try_cast(birth_date || '-01' AS DATE) IS NOT NULL
           THEN 2026 - CAST(substr(birth_date, 1, 4) AS INTEGER)
         WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(birth_date AS DATE) IS NOT NULL
           THEN 2026 - CAST(substr(birth_date, 1, 4) AS INTEGER)
       END AS INTEGER) AS age,
       address_city, address_state, address_country
FROM patient_history WHERE is_current
) ORDER BY position LIMIT 10
