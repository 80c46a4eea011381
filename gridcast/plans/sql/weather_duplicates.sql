WITH tagged AS (
    SELECT 'observed' AS kind, * FROM weather_observed UNION ALL SELECT 'forecast' AS kind, * FROM weather_forecast
),
d AS (SELECT kind, source, city, date, time, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM tagged) GROUP BY ALL)
SELECT kind, source, city, date, time, count(*) AS n_rows, min(d.n_distinct) AS n_distinct,
       min(temperature) AS temp_min, max(temperature) AS temp_max
FROM tagged JOIN d USING (kind, source, city, date, time) GROUP BY ALL HAVING count(*) > 1
