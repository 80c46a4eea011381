SELECT state, avg(AE) AS MAE, avg(APE) AS MAPE, count(*) AS n_rows,
       count(DISTINCT createTS) AS n_runs, max(createTS) AS last_run
FROM stored_forecasts WHERE type = 'tested' GROUP BY state
