WITH versions AS (FROM trips UNION ALL FROM republished_trips),
newest AS (
    FROM versions QUALIFY rank() OVER (PARTITION BY filename ORDER BY published_at DESC, etag DESC) = 1
),
grossed AS (
    SELECT *, base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips AS gross
    FROM newest
)
SELECT substr(filename, 16, 7) AS month, etag, hvfhs_license_num, pickup_datetime,
       pu.zone_name AS pickup_zone, pu.borough AS pickup_borough,
       dz.zone_name AS dropoff_zone, dz.borough AS dropoff_borough,
       hour(pickup_datetime)::INT AS hour_of_day, isodow(pickup_datetime)::INT AS day_of_week,
       coalesce(day_of_week <= 5 AND hour_of_day IN (7, 8, 9, 16, 17, 18), false) AS is_rush,
       CASE WHEN pickup_datetime >= request_datetime
            THEN (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 END AS wait_seconds,
       CASE WHEN trip_miles > 0 THEN base_passenger_fare / trip_miles END AS dollars_per_mile,
       gross AS gross_fare
FROM grossed
LEFT JOIN zones pu ON pu.locationid = pulocationid
LEFT JOIN zones dz ON dz.locationid = dolocationid
