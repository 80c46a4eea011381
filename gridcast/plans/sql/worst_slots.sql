SELECT state, CAST(rank AS INTEGER) AS rank, datetime, time_block, createTS, demand, demand_A, AE, APE FROM (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY APE DESC, datetime ASC, createTS DESC, demand ASC NULLS FIRST) AS rank
    FROM stored_forecasts WHERE type = 'tested' AND APE IS NOT NULL
) WHERE rank <= 5
