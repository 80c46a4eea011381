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
)
, reg_bounds AS (SELECT state, min(bucket) AS b0, max(bucket) AS b1 FROM trimmed GROUP BY state),
regular AS (
    SELECT g.state, g.datetime, CAST(g.datetime AS DATE) AS date,
           (hour(g.datetime) * 60 + minute(g.datetime)) // 15 + 1 AS tb, t.demand
    FROM (SELECT state, unnest(generate_series(b0, b1, INTERVAL 15 MINUTE)) AS datetime FROM reg_bounds) g
    LEFT JOIN trimmed t ON t.state = g.state AND t.bucket = g.datetime
),
isl AS (
    SELECT *, count(demand) OVER (PARTITION BY state ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM regular
)
SELECT state, min(datetime) AS gap_start, max(datetime) AS gap_end, count(*) AS n_slots, count(*) / 4.0 AS hours
FROM isl WHERE demand IS NULL GROUP BY state, island
