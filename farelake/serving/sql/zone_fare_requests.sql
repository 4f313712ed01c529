WITH cells AS (
    SELECT substr(filename, 16, 7) AS month, zone_name,
           hour(pickup_datetime)::INT AS hour_of_day, isodow(pickup_datetime)::INT AS day_of_week,
           median(base_passenger_fare / trip_miles) AS median_dollars_per_mile, count(*) AS trip_count
    FROM trips JOIN zones ON locationid = pulocationid
    WHERE base_passenger_fare IS NOT NULL AND trip_miles > 0
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY month ORDER BY round(median_dollars_per_mile, 6) DESC, zone_name, hour_of_day, day_of_week
    )::INT AS city_rank
    FROM cells
),
dearest AS (FROM ranked QUALIFY city_rank = min(city_rank) OVER (PARTITION BY month, zone_name)),
asked AS (
    SELECT request_id, zone_name, strftime(date_trunc('month', asked_at) - INTERVAL 1 DAY, '%Y-%m') AS month
    FROM view_requests JOIN zones USING (locationid)
    WHERE question = '1' AND asked_at IS NOT NULL
)
SELECT request_id, asked.month, asked.zone_name AS pickup_zone,
       hour_of_day, day_of_week, median_dollars_per_mile, trip_count, city_rank
FROM asked LEFT JOIN dearest ON dearest.month = asked.month AND dearest.zone_name IS NOT DISTINCT FROM asked.zone_name
