WITH per_state AS (
    SELECT region, createTS, type, datetime, state, avg(demand) AS forecast, min(demand_A) AS actual,
           min(time_block) AS time_block
    FROM stored_forecasts GROUP BY ALL
), agg AS (
    SELECT region, createTS, type, datetime, min(time_block) AS time_block, count(*) AS n_states,
           sum(forecast) AS total_forecast,
           CASE WHEN count(actual) = count(*) THEN sum(actual) END AS total_actual
    FROM per_state GROUP BY region, createTS, type, datetime
)
SELECT *, CASE WHEN total_actual <> 0 THEN abs(total_forecast - total_actual) / total_actual * 100 END AS ape FROM agg
