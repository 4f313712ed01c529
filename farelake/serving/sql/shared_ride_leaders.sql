WITH rides AS (
    SELECT filename, substr(filename, 16, 7) AS month, pickup_datetime::DATE AS pickup_date,
           pu.zone_name AS pickup_zone, dz.zone_name AS dropoff_zone,
           shared_request_flag = 'Y' AS requested, shared_match_flag = 'Y' AS matched
    FROM trips JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
),
bounds AS (
    SELECT strftime((max(month) || '-01')::DATE - 90, '%Y-%m') AS start_month, max(month) AS end_month
    FROM rides WHERE requested
)
SELECT pickup_zone, dropoff_zone, count(*) FILTER (matched) / count(*) AS match_rate, count(*) AS total_requests
FROM rides JOIN bounds ON month >= start_month
WHERE requested
GROUP BY pickup_zone, dropoff_zone
HAVING total_requests >= 500
ORDER BY match_rate DESC, pickup_zone, dropoff_zone
LIMIT 20
