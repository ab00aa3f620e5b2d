WITH a AS (SELECT DISTINCT id, coalesce(record_hash, md5(concat_ws('||', name_family, gender, birth_date, address_city, address_state))) AS h FROM patient_history
           WHERE valid_from <= DATE '2025-12-01' AND (valid_to IS NULL OR DATE '2025-12-01' < valid_to)),
     b AS (SELECT DISTINCT id, coalesce(record_hash, md5(concat_ws('||', name_family, gender, birth_date, address_city, address_state))) AS h FROM patient_history
           WHERE valid_from <= DATE '2026-03-01' AND (valid_to IS NULL OR DATE '2026-03-01' < valid_to)),
     ids AS (SELECT id FROM a UNION SELECT id FROM b),
     s AS (SELECT ids.id,
                  (SELECT count(*) FROM a WHERE a.id = ids.id) AS na,
                  (SELECT count(*) FROM b WHERE b.id = ids.id) AS nb,
                  (SELECT count(*) FROM a WHERE a.id = ids.id AND a.h NOT IN (SELECT h FROM b WHERE b.id = ids.id))
                + (SELECT count(*) FROM b WHERE b.id = ids.id AND b.h NOT IN (SELECT h FROM a WHERE a.id = ids.id)) AS differ
           FROM ids)
SELECT id, CASE WHEN na = 0 THEN 'added' WHEN nb = 0 THEN 'removed' ELSE 'changed' END AS change
FROM s WHERE differ > 0
