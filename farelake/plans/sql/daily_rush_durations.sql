WITH rush AS (
    SELECT filename, substr(filename, 16, 7) AS month, pickup_datetime::DATE AS pickup_date,
           pu.borough AS pickup_borough, dz.borough AS dropoff_borough, trip_time
    FROM trips JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
    WHERE isodow(pickup_datetime) <= 5 AND hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18)
      AND trip_time IS NOT NULL
),
counted AS (SELECT * EXCLUDE (filename), count(*) AS trip_count FROM rush GROUP BY ALL)
SELECT month, pickup_date, pickup_borough, dropoff_borough,
       list(trip_time ORDER BY trip_time) AS trip_times,
       list(trip_count ORDER BY trip_time) AS trip_counts,
       sum(trip_count)::BIGINT AS sample_size
FROM counted
GROUP BY ALL
