SELECT state, min(city) AS city, count(DISTINCT city) AS n_cities, count(*) AS n_rows, count(DISTINCT region) AS n_regions
FROM city_registry GROUP BY state
