WITH t AS (
  SELECT r.name_family AS rf, s.name_family AS sf, r.gender AS rg, s.gender AS sg, r.birth_date AS rb, s.birth_date AS sb,
         r.address_city AS rc, s.address_city AS sc, r.address_state AS rs, s.address_state AS ss
  FROM patient_history r JOIN patient_history s ON r.id = s.id AND r.valid_to = s.valid_from
  WHERE NOT (r.id IS NOT DISTINCT FROM s.id AND r.resource_type IS NOT DISTINCT FROM s.resource_type
    AND r.name_family IS NOT DISTINCT FROM s.name_family AND r.name_given IS NOT DISTINCT FROM s.name_given
    AND r.gender IS NOT DISTINCT FROM s.gender AND r.birth_date IS NOT DISTINCT FROM s.birth_date
    AND r.address_city IS NOT DISTINCT FROM s.address_city AND r.address_state IS NOT DISTINCT FROM s.address_state
    AND r.address_country IS NOT DISTINCT FROM s.address_country AND r.raw_json IS NOT DISTINCT FROM s.raw_json
    AND r.extraction_timestamp IS NOT DISTINCT FROM s.extraction_timestamp AND r.api_url IS NOT DISTINCT FROM s.api_url
    AND r.ingestion_date IS NOT DISTINCT FROM s.ingestion_date AND r.record_hash IS NOT DISTINCT FROM s.record_hash
    AND r.is_current IS NOT DISTINCT FROM s.is_current AND r.valid_from IS NOT DISTINCT FROM s.valid_from
    AND r.valid_to IS NOT DISTINCT FROM s.valid_to))
SELECT 'name_family' AS attribute, count(*) FILTER (WHERE rf IS DISTINCT FROM sf) AS changes, count(*) AS transitions FROM t
UNION ALL SELECT 'gender', count(*) FILTER (WHERE rg IS DISTINCT FROM sg), count(*) FROM t
UNION ALL SELECT 'birth_date', count(*) FILTER (WHERE rb IS DISTINCT FROM sb), count(*) FROM t
UNION ALL SELECT 'address_city', count(*) FILTER (WHERE rc IS DISTINCT FROM sc), count(*) FROM t
UNION ALL SELECT 'address_state', count(*) FILTER (WHERE rs IS DISTINCT FROM ss), count(*) FROM t
