WITH series AS (
    SELECT state, city, region, regionId FROM (
        SELECT *, row_number() OVER (PARTITION BY state ORDER BY city, region, regionId NULLS FIRST) AS rn
        FROM city_registry WHERE region IN ('N1', 'N2', 'N3', 'W1', 'W2', 'W3')
    ) WHERE rn = 1
)
SELECT state, city, region, regionId FROM series
