WITH live AS (SELECT * FROM stored_forecasts WHERE type = 'live'),
newest AS (SELECT state, datetime, max(createTS) AS createTS FROM live GROUP BY ALL)
SELECT state, datetime, min(time_block) AS time_block, createTS, avg(demand) AS demand, count(*) AS n_versions
FROM live JOIN newest USING (state, datetime, createTS) GROUP BY state, datetime, createTS
