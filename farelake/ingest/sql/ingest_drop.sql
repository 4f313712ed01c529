WITH located AS (
    SELECT trips.*, hour(pickup_datetime) AS hour_of_day, isodow(pickup_datetime) AS day_of_week,
           pu.locationid IS NOT NULL AS pickup_known, dz.locationid IS NOT NULL AS dropoff_known,
           [pu.zone_name, dz.zone_name] AS zone_pair, [pu.borough, dz.borough] AS borough_pair
    FROM trips
    LEFT JOIN zones pu ON pu.locationid = pulocationid
    LEFT JOIN zones dz ON dz.locationid = dolocationid
),
judged (filename, aggregate_name, group_key, qualifies) AS (
    SELECT filename, 'fare', [pulocationid, hour_of_day, day_of_week]::VARCHAR[],
           pickup_known AND base_passenger_fare IS NOT NULL AND trip_miles > 0
    FROM located
    UNION ALL
    SELECT filename, 'wait', [pulocationid, hour_of_day]::VARCHAR[],
           pickup_known AND pickup_datetime >= request_datetime
    FROM located
    UNION ALL
    SELECT filename, 'shared', zone_pair, pickup_known AND dropoff_known AND shared_request_flag = 'Y'
    FROM located
    UNION ALL
    SELECT filename, 'pay', [hvfhs_license_num], true
    FROM located
    UNION ALL
    SELECT filename, 'rush', borough_pair,
           pickup_known AND dropoff_known AND trip_time IS NOT NULL
           AND day_of_week <= 5 AND hour_of_day IN (7, 8, 9, 16, 17, 18)
    FROM located
)
SELECT filename, aggregate_name,
       count(DISTINCT group_key) FILTER (qualifies) AS group_count, count(*) FILTER (qualifies) AS trip_count
FROM judged
GROUP BY ALL
