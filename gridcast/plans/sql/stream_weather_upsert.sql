SELECT source, city, date, time, CAST(date AS TIMESTAMP) + to_seconds(time) AS instant,
       avg(temperature) AS temperature, avg(dewPoint) AS dewPoint, avg(humidity) AS humidity,
       avg(windSpeed) AS windSpeed, avg(windDirectionDegrees) AS windDirectionDegrees,
       avg(cloudcover) AS cloudcover, count(*) AS n_reports
FROM weather_observed GROUP BY source, city, date, time
