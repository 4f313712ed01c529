WITH waits AS (
    SELECT *, substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
           pickup_datetime::DATE AS pickup_date, hour(pickup_datetime)::INT AS hour_of_day,
           (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait
    FROM trips JOIN zones ON locationid = pulocationid
    WHERE pickup_datetime >= request_datetime
),
mornings AS (SELECT pulocationid, pickup_date, wait FROM waits WHERE hour_of_day = 8)
SELECT request_id, zone_name AS pickup_zone,
       quantile_cont(wait, 0.5) AS p50, quantile_cont(wait, 0.9) AS p90, count(wait) AS sample_size
FROM view_requests
JOIN zones USING (locationid)
LEFT JOIN mornings
    ON pulocationid = locationid AND pickup_date BETWEEN asked_at::DATE - 30 AND asked_at::DATE - 1
WHERE question = '2' AND asked_at IS NOT NULL
GROUP BY ALL
