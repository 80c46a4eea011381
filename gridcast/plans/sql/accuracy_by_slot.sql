SELECT state, time_block, avg(AE) AS MAE, avg(APE) AS MAPE, count(*) AS n_rows,
       count(DISTINCT createTS) AS n_runs
FROM stored_forecasts WHERE type = 'tested' GROUP BY ALL
