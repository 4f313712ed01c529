SELECT date_trunc('hour', pickup_datetime) AS hour_start, zone_name AS pickup_zone, count(*) AS trip_count,
       count(base_passenger_fare) FILTER (trip_miles > 0) AS priced_count,
       avg(base_passenger_fare / trip_miles) FILTER (trip_miles > 0) AS mean_dollars_per_mile
FROM trips JOIN zones ON locationid = pulocationid
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
