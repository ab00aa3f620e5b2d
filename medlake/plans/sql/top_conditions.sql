SELECT CAST(row_number() OVER (ORDER BY condition_count DESC, code_code NULLS FIRST, code_display NULLS FIRST,
         clinical_status NULLS FIRST) AS INTEGER) AS rank, *
FROM (
SELECT code_code, code_display, clinical_status, count(*) AS condition_count,
       count(DISTINCT subject_reference) AS unique_patients
FROM condition_history WHERE is_current
GROUP BY code_code, code_display, clinical_status
) ORDER BY rank LIMIT 10
