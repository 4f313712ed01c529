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
),
ranked AS (
    SELECT pickup_borough, dropoff_borough, early,
           count(*) FILTER (early) OVER pair AS size_1, count(*) FILTER (NOT early) OVER pair AS size_2,
           count(*) FILTER (early) OVER shorter AS up_to_1,
           count(*) FILTER (NOT early) OVER shorter AS up_to_2,
           (rank() OVER shorter + count(*) OVER shorter) / 2 AS middle_rank
    FROM halves
    WHERE pickup_borough <> 'N/A' AND dropoff_borough <> 'N/A'
    WINDOW pair AS (PARTITION BY pickup_borough, dropoff_borough),
           shorter AS (PARTITION BY pickup_borough, dropoff_borough ORDER BY trip_time)
)
SELECT pickup_borough, dropoff_borough, size_1, size_2,
       max(abs(up_to_1 / size_1 - up_to_2 / size_2)) AS max_gap,
       (sum(middle_rank) FILTER (NOT early) - size_2 * (size_2 + 1) / 2) / (size_1 * size_2) AS prob_slower
FROM ranked
WHERE size_1 >= 100 AND size_2 >= 100
GROUP BY pickup_borough, dropoff_borough, size_1, size_2
