WITH waits AS (
    SELECT *, substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
           pickup_datetime::DATE AS pickup_date, hour(pickup_datetime)::INT AS hour_of_day,
           (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait
    FROM trips JOIN zones ON locationid = pulocationid
    WHERE pickup_datetime >= request_datetime
)
SELECT filename, pulocationid AS location_id, hour_of_day, pickup_zone, list_sort(list(wait)) AS wait_values
FROM waits
GROUP BY ALL
