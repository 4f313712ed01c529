WITH versions AS (FROM trips UNION ALL FROM republished_trips),
newest AS (
    FROM versions QUALIFY rank() OVER (PARTITION BY filename ORDER BY published_at DESC, etag DESC) = 1
),
sides AS (
    FROM (SELECT 'before' AS side, * FROM trips UNION ALL SELECT 'after', * FROM newest)
    WHERE filename IN (SELECT filename FROM republished_trips)
),
cells AS (
    SELECT side, substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
           hour(pickup_datetime)::INT AS hour_of_day, isodow(pickup_datetime)::INT AS day_of_week,
           median(base_passenger_fare / trip_miles) AS median_dollars_per_mile, count(*) AS trip_count
    FROM sides JOIN zones ON locationid = pulocationid
    WHERE base_passenger_fare IS NOT NULL AND trip_miles > 0
    GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (
        PARTITION BY side, month
        ORDER BY round(median_dollars_per_mile, 6) DESC, pickup_zone, hour_of_day, day_of_week
    ))::INT AS place
    FROM cells
)
SELECT month, pickup_zone, hour_of_day, day_of_week,
       min(place) FILTER (side = 'before') AS rank_before, min(place) FILTER (side = 'after') AS rank_after,
       min(median_dollars_per_mile) FILTER (side = 'before') AS median_before,
       min(median_dollars_per_mile) FILTER (side = 'after') AS median_after
FROM ranked
GROUP BY ALL
HAVING min(place) <= 100
