SELECT class_code,
       count(*) FILTER (WHERE period_end >= period_start) AS encounters,
       avg((epoch_us(period_end) - epoch_us(period_start)) / 3600000000.0) FILTER (WHERE period_end >= period_start) AS avg_hours,
       max((epoch_us(period_end) - epoch_us(period_start)) / 3600000000.0) FILTER (WHERE period_end >= period_start) AS max_hours,
       count(*) FILTER (WHERE period_end < period_start) AS reversed,
       count(*) FILTER (WHERE period_start IS NOT NULL AND period_end IS NULL) AS open
FROM encounter_history WHERE is_current GROUP BY class_code
