WITH rush AS (
    SELECT substr(filename, 16, 7) AS month, pu.borough AS pickup_borough, dz.borough AS dropoff_borough, trip_time
    FROM trips JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
    WHERE isodow(pickup_datetime) <= 5 AND hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18)
      AND trip_time IS NOT NULL
),
monthly AS (
    SELECT pickup_borough, dropoff_borough, median(trip_time) AS median_time, count(*) AS trip_count,
           dense_rank() OVER (ORDER BY month) <= (SELECT count(DISTINCT month) // 2 FROM rush) AS early
    FROM rush
    GROUP BY month, pickup_borough, dropoff_borough
)
SELECT pickup_borough, dropoff_borough,
       avg(median_time) FILTER (early) AS med_1, avg(median_time) FILTER (NOT early) AS med_2,
       abs(100 * (med_2 - med_1) / nullif(med_1, 0)) AS pct_change,
       (sum(trip_count) FILTER (early))::BIGINT AS size_1, (sum(trip_count) FILTER (NOT early))::BIGINT AS size_2
FROM monthly
GROUP BY pickup_borough, dropoff_borough
HAVING size_1 > 0 AND size_2 > 0
