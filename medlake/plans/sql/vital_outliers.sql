WITH n AS (SELECT id, code_code, value_unit, try_cast(value_quantity AS DOUBLE) AS value
           FROM observation_history WHERE is_current AND try_cast(value_quantity AS DOUBLE) IS NOT NULL),
     s AS (SELECT code_code, value_unit, avg(value) AS m, stddev_pop(value) AS sd FROM n GROUP BY 1, 2)
SELECT n.id, n.code_code, n.value_unit, n.value, (n.value - s.m) / s.sd AS z
FROM n JOIN s ON n.code_code IS NOT DISTINCT FROM s.code_code AND n.value_unit IS NOT DISTINCT FROM s.value_unit
WHERE s.sd > 0 AND abs(n.value - s.m) > 3 * s.sd
