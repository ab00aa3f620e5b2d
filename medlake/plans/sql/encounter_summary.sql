SELECT id AS encounter_id, status, class_code, class_display, subject_reference,
       string_split(subject_reference, '/')[2] AS patient_id, period_start, period_end,
       CAST(date_diff('day', CAST(period_start AS DATE), CAST(period_end AS DATE)) AS INTEGER) AS duration_days
FROM encounter_history WHERE is_current
