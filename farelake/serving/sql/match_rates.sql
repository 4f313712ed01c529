SELECT pu.zone_name AS pickup_zone, dz.zone_name AS dropoff_zone,
       count(*) FILTER (shared_match_flag = 'Y') / count(*) AS match_rate, count(*) AS total_requests
FROM trips JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
WHERE shared_request_flag = 'Y' AND substr(filename, 16, 7) BETWEEN '2024-09' AND '2024-12'
GROUP BY ALL
HAVING total_requests >= 500
