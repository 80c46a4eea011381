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
)
SELECT state, bucket, demand, n_readings FROM buckets
