SELECT state, createTS, type, count(*) AS n_rows, count(DISTINCT time_block) AS n_slots,
       count(*) - count(DISTINCT time_block) AS n_copies,
       sum(CASE WHEN demand_A IS NOT NULL AND (
              NOT coalesce(abs(AE - floor(abs(demand - demand_A) * 1000 + 0.5) / 1000) <= 0.0005, AE IS NULL AND demand IS NULL)
              OR (CASE WHEN demand_A = 0 THEN APE IS NOT NULL
                       ELSE NOT coalesce(abs(APE - floor(AE / demand_A * 100 * 1000 + 0.5) / 1000) <= 0.0005, APE IS NULL AND AE IS NULL) END))
           THEN 1 ELSE 0 END) AS n_bad_error
FROM stored_forecasts GROUP BY ALL
