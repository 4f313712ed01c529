WITH windowed AS (
    SELECT pickup_datetime::DATE + unnest(range(1, 91))::INT AS window_end,
           pu.borough AS pickup_borough, dz.borough AS dropoff_borough, shared_match_flag = 'Y' AS matched
    FROM trips JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
    WHERE shared_request_flag = 'Y' AND pickup_datetime IS NOT NULL
)
SELECT window_end, pickup_borough, dropoff_borough, count(*) AS shared_requests,
       count(*) FILTER (matched) AS shared_matches, count(*) FILTER (matched) / count(*) AS match_rate
FROM windowed
GROUP BY ALL
