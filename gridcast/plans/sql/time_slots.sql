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
)
SELECT state, site_time, time_bucket(INTERVAL 15 MINUTE, site_time) AS bucket,
       CAST(time_bucket(INTERVAL 15 MINUTE, site_time) AS DATE) AS date,
       strftime(time_bucket(INTERVAL 15 MINUTE, site_time), '%H:%M:%S') AS time,
       (hour(site_time) * 60 + minute(site_time)) // 15 + 1 AS tb, demand
FROM routed
