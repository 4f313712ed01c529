SELECT substr(filename, 16, 7) AS month, pickup_datetime::DATE AS pickup_date, zone_name AS pickup_zone,
       hour(pickup_datetime)::INT AS hour_of_day,
       epoch_us(pickup_datetime) - epoch_us(request_datetime) AS wait_micros, count(*) AS trip_count
FROM trips JOIN zones ON locationid = pulocationid
WHERE pickup_datetime >= request_datetime
GROUP BY ALL
