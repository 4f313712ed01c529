WITH versions AS (FROM trips UNION ALL FROM republished_trips),
newest AS (
    FROM versions QUALIFY rank() OVER (PARTITION BY filename ORDER BY published_at DESC, etag DESC) = 1
),
cells AS (
    SELECT substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
           hour(pickup_datetime)::INT AS hour_of_day, isodow(pickup_datetime)::INT AS day_of_week,
           median(base_passenger_fare / trip_miles) AS median_dollars_per_mile, count(*) AS trip_count
    FROM newest JOIN zones ON locationid = pulocationid
    WHERE base_passenger_fare IS NOT NULL AND trip_miles > 0
    GROUP BY ALL
)
SELECT * FROM cells
