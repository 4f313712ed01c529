WITH grossed AS (
    SELECT *, base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips AS gross
    FROM trips
),
checked AS (
    SELECT filename, concat_ws('+',
        CASE WHEN pu.locationid IS NULL OR dz.locationid IS NULL THEN 'zone' END,
        CASE WHEN (request_datetime <= pickup_datetime) IS NOT TRUE THEN 'wait' END,
        CASE WHEN coalesce(trip_time, 0) <= 0 THEN 'duration' END,
        CASE WHEN coalesce(trip_miles, 0) <= 0 THEN 'distance' END,
        CASE WHEN gross IS NULL OR driver_pay IS NULL THEN 'amount' END,
        CASE WHEN coalesce(shared_request_flag, '') NOT IN ('Y', 'N')
               OR coalesce(shared_match_flag, '') NOT IN ('Y', 'N') THEN 'flag' END
    ) AS faults
    FROM grossed
    LEFT JOIN zones pu ON pu.locationid = pulocationid
    LEFT JOIN zones dz ON dz.locationid = dolocationid
)
SELECT filename, coalesce(nullif(faults, ''), 'ok') AS verdict, count(*) AS trip_count
FROM checked
GROUP BY ALL
