SELECT 'northern' AS feed, state, site_time, load_value AS demand, CAST(site_time AS DATE) AS date FROM northern_load
UNION ALL
SELECT 'western' AS feed, state, site_time, demand, CAST(site_time AS DATE) AS date FROM western_demand
