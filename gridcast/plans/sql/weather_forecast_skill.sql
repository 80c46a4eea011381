WITH f AS (
    SELECT source, city, CAST(date AS TIMESTAMP) + to_seconds(time) AS instant, avg(temperature) AS f
    FROM weather_forecast GROUP BY ALL HAVING avg(temperature) IS NOT NULL
), o AS (
    SELECT source, city, CAST(date AS TIMESTAMP) + to_seconds(time) AS instant, avg(temperature) AS o
    FROM weather_observed GROUP BY ALL HAVING avg(temperature) IS NOT NULL
)
SELECT source, city, CAST(instant AS DATE) AS date, count(*) AS n_pairs, avg(abs(f - o)) AS mae,
       avg(f - o) AS bias, max(abs(f - o)) AS max_abs_error
FROM f JOIN o USING (source, city, instant) GROUP BY ALL
