WITH rides AS (
    SELECT filename, substr(filename, 16, 7) AS month, pickup_datetime::DATE AS pickup_date,
           pu.zone_name AS pickup_zone, dz.zone_name AS dropoff_zone,
           shared_request_flag = 'Y' AS requested, shared_match_flag = 'Y' AS matched
    FROM trips JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
)
SELECT pickup_zone, dropoff_zone,
       count(*) FILTER (matched) / count(*) FILTER (requested) AS match_rate,
       count(*) FILTER (requested) AS total_requests
FROM rides
WHERE pickup_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'
GROUP BY pickup_zone, dropoff_zone
HAVING total_requests >= 500
ORDER BY match_rate DESC, pickup_zone, dropoff_zone
LIMIT 20
