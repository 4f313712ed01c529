WITH stages AS (
    SELECT borough AS pickup_borough,
           CASE WHEN wav_request_flag = 'Y' THEN 'wheelchair'
                WHEN shared_request_flag = 'Y' THEN 'shared'
                ELSE 'standard' END AS service,
           (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait,
           (epoch_us(on_scene_datetime) - epoch_us(request_datetime)) / 1e6 AS approach,
           (epoch_us(pickup_datetime) - epoch_us(on_scene_datetime)) / 1e6 AS boarding,
           approach >= 0 AND boarding >= 0 AS staged
    FROM trips JOIN zones ON locationid = pulocationid
    WHERE pickup_datetime >= request_datetime
)
SELECT pickup_borough, service, count(*) AS trip_count,
       quantile_cont(wait, 0.5) AS wait_p50, quantile_cont(wait, 0.9) AS wait_p90,
       count(*) FILTER (staged) AS staged_count,
       quantile_cont(approach, 0.9) FILTER (staged) AS approach_p90,
       quantile_cont(boarding, 0.9) FILTER (staged) AS boarding_p90
FROM stages
GROUP BY ALL
