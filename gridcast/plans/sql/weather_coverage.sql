SELECT source, city, date, count(*) AS n_rows,
       sum(CASE WHEN time % 900 <> 0 THEN 1 ELSE 0 END) AS n_off_grid,
       sum(CASE WHEN temperature IS NULL OR temperature < 0 THEN 1 ELSE 0 END) AS n_rejected,
       count(DISTINCT CASE WHEN time % 900 = 0 AND temperature IS NOT NULL AND temperature >= 0 THEN time END) AS n_grid_instants,
       min(time) AS first_time, max(time) AS last_time
FROM weather_observed GROUP BY ALL
