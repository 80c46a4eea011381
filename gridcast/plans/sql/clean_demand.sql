WITH series AS (
    SELECT state, city, region, regionId FROM (
        SELECT *, row_number() OVER (PARTITION BY state ORDER BY city, region, regionId NULLS FIRST) AS rn
        FROM city_registry WHERE region IN ('N1', 'N2', 'N3', 'W1', 'W2', 'W3')
    ) WHERE rn = 1
),
routed AS (
    SELECT s.state, f.site_time, f.load_value AS demand
    FROM northern_load f JOIN series s
      ON lower(rtrim(f.state)) = lower(rtrim(s.state)) AND s.region IN ('N1', 'N2', 'N3')
    UNION ALL
    SELECT s.state, f.site_time, f.demand
    FROM western_demand f JOIN series s
      ON lower(rtrim(f.state)) = lower(rtrim(s.state)) AND s.region IN ('W1', 'W2', 'W3')
),
valid AS (
    SELECT * FROM routed
    WHERE site_time <= TIMESTAMP '2024-05-30 14:07:00' AND demand IS NOT NULL AND NOT isnan(demand) AND demand >= 0
),
buckets AS (
    SELECT state, time_bucket(INTERVAL 15 MINUTE, site_time) AS bucket,
           avg(demand) AS demand, count(*) AS n_readings
    FROM valid GROUP BY ALL
),
quantiles AS (
    SELECT state, quantile_cont(demand, 0.0001) AS q_lo, quantile_cont(demand, 0.9999) AS q_hi,
           count(*) AS n_buckets
    FROM buckets GROUP BY state
),
trimmed AS (
    SELECT b.state, b.bucket, b.demand, b.n_readings
    FROM buckets b JOIN quantiles q USING (state)
    WHERE b.demand > q.q_lo AND b.demand < q.q_hi
),
d0 AS (
    SELECT state, min(date) AS d0, count(*) AS n_complete_days FROM (
        SELECT state, CAST(bucket AS DATE) AS date, count(*) AS n FROM trimmed GROUP BY ALL
    ) WHERE n = 96 GROUP BY state
),
spine AS (
    SELECT state, unnest(generate_series(CAST(d0 AS TIMESTAMP), TIMESTAMP '2024-05-30 23:45:00', INTERVAL 15 MINUTE)) AS datetime
    FROM d0
),
grid AS (
    SELECT s.state, s.datetime, CAST(s.datetime AS DATE) AS date, strftime(s.datetime, '%H:%M:%S') AS time,
           (hour(s.datetime) * 60 + minute(s.datetime)) // 15 + 1 AS tb, t.demand,
           (CAST(s.datetime AS DATE) - DATE '1970-01-01') AS dn
    FROM spine s LEFT JOIN trimmed t ON t.state = s.state AND t.bucket = s.datetime
),
grid_w AS (
    SELECT *, last_value(demand IGNORE NULLS) OVER wf AS pv_demand, last_value(CASE WHEN demand IS NOT NULL THEN dn END IGNORE NULLS) OVER wf AS px_demand, last_value(demand IGNORE NULLS) OVER wb AS nv_demand, last_value(CASE WHEN demand IS NOT NULL THEN dn END IGNORE NULLS) OVER wb AS nx_demand
    FROM grid
    WINDOW wf AS (PARTITION BY state, tb ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wb AS (PARTITION BY state, tb ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
clean AS (
    SELECT state, datetime, date, time, tb,
           coalesce(coalesce(demand, CASE WHEN nx_demand IS NOT NULL THEN pv_demand + (nv_demand - pv_demand) * (dn - px_demand) / (nx_demand - px_demand) END, pv_demand), avg(coalesce(demand, CASE WHEN nx_demand IS NOT NULL THEN pv_demand + (nv_demand - pv_demand) * (dn - px_demand) / (nx_demand - px_demand) END, pv_demand)) OVER (PARTITION BY state, tb)) AS demand,
           demand IS NULL AS imputed
    FROM grid_w
)
SELECT state, datetime, date, time, tb, demand, imputed FROM clean
