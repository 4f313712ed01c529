WITH waits AS (
    SELECT *, substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
           pickup_datetime::DATE AS pickup_date, hour(pickup_datetime)::INT AS hour_of_day,
           (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait
    FROM trips JOIN zones ON locationid = pulocationid
    WHERE pickup_datetime >= request_datetime
)
SELECT pickup_zone, hour_of_day,
       quantile_cont(wait, 0.5) AS p50, quantile_cont(wait, 0.9) AS p90, count(wait) AS sample_size
FROM waits
WHERE month BETWEEN '2024-09' AND '2024-12'
GROUP BY ALL
