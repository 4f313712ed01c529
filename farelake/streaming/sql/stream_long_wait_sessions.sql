WITH long_waits AS (
    SELECT locationid, request_datetime, (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait,
           request_datetime > lag(request_datetime) OVER in_time + INTERVAL 1800 SECOND AS opens_spell
    FROM trips JOIN zones ON locationid = pulocationid
    WHERE wait >= 600
    WINDOW in_time AS (PARTITION BY locationid ORDER BY request_datetime)
),
numbered AS (
    SELECT *, count(*) FILTER (opens_spell) OVER (PARTITION BY locationid ORDER BY request_datetime) AS spell
    FROM long_waits
)
SELECT locationid, min(request_datetime) AS first_request, max(request_datetime) AS last_request,
       count(*) AS trip_count, max(wait) AS max_wait
FROM numbered
GROUP BY locationid, spell
