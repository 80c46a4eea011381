WITH tagged AS (
    SELECT 'observed' AS kind, * FROM weather_observed UNION ALL SELECT 'forecast' AS kind, * FROM weather_forecast
)
SELECT kind, source, city, date, time, CAST(date AS TIMESTAMP) + to_seconds(time) AS instant,
       temperature, dewPoint, humidity, windSpeed, windDirectionDegrees, cloudcover
FROM tagged
