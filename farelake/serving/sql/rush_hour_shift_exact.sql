WITH rush AS (
    SELECT filename, substr(filename, 16, 7) AS month, pickup_datetime::DATE AS pickup_date,
           pu.borough AS pickup_borough, dz.borough AS dropoff_borough, trip_time
    FROM trips JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
    WHERE isodow(pickup_datetime) <= 5 AND hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18)
      AND trip_time IS NOT NULL
),
halves AS (
    SELECT *, pickup_date < DATE '2024-11-01' AS early FROM rush
    WHERE pickup_date BETWEEN DATE '2024-09-01' AND DATE '2024-12-31'
)
SELECT pickup_borough, dropoff_borough,
       median(trip_time) FILTER (early) AS med_1, median(trip_time) FILTER (NOT early) AS med_2,
       abs(100 * (med_2 - med_1) / nullif(med_1, 0)) AS pct_change,
       count(*) FILTER (early) AS size_1, count(*) FILTER (NOT early) AS size_2
FROM halves
WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
GROUP BY pickup_borough, dropoff_borough
HAVING size_1 > 0 AND size_2 > 0
ORDER BY round(pct_change, 6) DESC NULLS FIRST, pickup_borough, dropoff_borough
LIMIT 10
