WITH cells AS (
    SELECT substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
           hour(pickup_datetime)::INT AS hour_of_day, isodow(pickup_datetime)::INT AS day_of_week,
           median(base_passenger_fare / trip_miles) AS median_dollars_per_mile, count(*) AS trip_count
    FROM trips JOIN zones ON locationid = pulocationid
    WHERE base_passenger_fare IS NOT NULL AND trip_miles > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (month) FROM cells
WHERE month = (SELECT max(month) FROM cells)
ORDER BY round(median_dollars_per_mile, 6) DESC, pickup_zone, hour_of_day, day_of_week
LIMIT 100
