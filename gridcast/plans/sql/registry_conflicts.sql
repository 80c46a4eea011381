WITH d AS (SELECT state, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM city_registry) GROUP BY state)
SELECT r.state, count(*) AS n_rows, list_sort(list_distinct(list(region))) AS regions,
       bool_or(region IS NULL) AS has_null_region, count(*) - min(d.n_distinct) AS n_copies
FROM city_registry r JOIN d USING (state) GROUP BY r.state
HAVING count(*) > 1 OR bool_or(region IS NULL)
